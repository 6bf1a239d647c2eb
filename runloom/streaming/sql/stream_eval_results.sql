with events as (
    from {{log_events}}
    join (select distinct run_id, line_no, logged_at from eval_log) using (run_id, line_no)
)
select
    run_id, sample_id, v.line_no as verdict_line, model,
    from_json(s.data -> 'sampled', '["varchar"]') as sampled,
    case when v.type = 'match' then (v.data ->> 'correct')::boolean end as correct,
    case when v.type = 'metrics' then v.data ->> 'choice' end as choice,
    case when v.type = 'metrics' then (v.data ->> 'score')::double end as score,
    date_diff('microsecond', s.logged_at, v.logged_at) / 1e6 as wait_seconds,
    (s.data ->> 'usage_total_tokens')::bigint as tokens,
    tokens * coalesce(rate, 0) / 1000 as completion_cost
from (from events where type = 'sampling' and place = 1) s
left join (from events where type in ('match', 'metrics')) v using (run_id, sample_id)
left join {{run_settings}} using (run_id)
