with samples as (
    select
        run_id, sample_id, count(*) as n_samplings,
        list(from_json(data -> 'sampled', '["varchar"]') order by line_no) as answers,
        list((data ->> 'usage_total_tokens')::bigint order by line_no) as usage
    from {{log_events}}
    where type = 'sampling'
    group by all
)
select
    run_id, sample_id, n_samplings, answers[1] as sampled, usage[1] as tokens,
    answers[2] as modelgraded_sampled,
    usage[2] as modelgraded_tokens,
    answers[3] as meta_modelgraded_sampled,
    usage[3] as meta_modelgraded_tokens
from samples
