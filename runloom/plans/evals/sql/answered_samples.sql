-- Each sample that has a sampling event, with its first event of each type.
with events as {{log_events}}
select
    s.run_id, s.sample_id,
    case
        when json_type(s.data -> 'prompt') = 'ARRAY'
            then from_json(s.data -> 'prompt', '[{"role": "varchar", "content": "varchar"}]')
    end as messages,
    coalesce(array_to_string(from_json(s.data -> 'sampled', '["varchar"]'), chr(10)), '') as answer,
    (s.data ->> 'usage_total_tokens')::bigint as tokens,
    m.line_no as match_line,
    (m.data ->> 'correct')::boolean as correct,
    g.line_no as metrics_line,
    g.data ->> 'choice' as choice,
    coalesce(correct, choice = 'Y') as verdict
from (from events where type = 'sampling' and place = 1) s
left join (from events where type = 'match' and place = 1) m using (run_id, sample_id)
left join (from events where type = 'metrics' and place = 1) g using (run_id, sample_id)
