select
    run_id, count(*) as n_samples,
    count(coalesce(match_line, metrics_line)) as n_scored,
    count(*) filter (correct or (match_line is null and choice = 'Y')) as n_correct,
    coalesce(sum(s.tokens), 0)::bigint as tokens,
    run_id in (select run_id from {{log_lines}} where json_type(record -> 'final_report') <> 'NULL') as finished
from {{answered_samples}} s
group by run_id
