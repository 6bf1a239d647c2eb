with events as (
    from {{log_events}}
    join (select distinct run_id, line_no, logged_at from eval_log) using (run_id, line_no)
),
settled as (
    select
        c.run_id, c.sample_id, c.line_no, v.line_no as verdict_line,
        case v.type when 'match' then (v.data ->> 'correct')::boolean else (v.data ->> 'choice') = 'Y' end as verdict,
        date_diff('microsecond', c.logged_at, v.logged_at) / 1e6 as wait_seconds,
        (c.data ->> 'usage_total_tokens')::bigint as tokens
    from (from events where type = 'sampling') c
    left join (from events where type in ('match', 'metrics')) v
        on c.run_id = v.run_id and c.sample_id = v.sample_id
        and v.logged_at between c.logged_at and c.logged_at + interval 600 seconds
    qualify row_number() over (partition by c.run_id, c.line_no order by v.line_no) = 1
)
select settled.*, model, tokens * coalesce(rate, 0) / 1000 as completion_cost
from settled
left join {{run_settings}} using (run_id)
