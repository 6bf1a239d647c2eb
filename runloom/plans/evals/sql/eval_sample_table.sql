with events as {{log_events}}
select
    s.run_id, s.sample_id, m.line_no as match_line,
    g.line_no as metrics_line,
    eval_name, model, registry_version,
    (m.data ->> 'correct')::boolean as correct,
    g.data ->> 'choice' as choice,
    (g.data ->> 'score')::double as score,
    (s.data ->> 'usage_total_tokens')::bigint as tokens,
    tokens * coalesce(rate, 0) / 1000 as completion_cost
from (from events where type = 'sampling' and place = 1) s
left join (from events where type = 'match') m using (run_id, sample_id)
left join (from events where type = 'metrics') g using (run_id, sample_id)
left join {{first_specs}} using (run_id)
left join {{run_settings}} using (run_id)
where (m.line_no is not null or s.run_id not in (select run_id from events where type = 'match'))
    and (g.line_no is not null or s.run_id not in (select run_id from events where type = 'metrics'))
