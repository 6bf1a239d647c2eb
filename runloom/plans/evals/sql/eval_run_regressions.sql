with verdicts as (
    select
        run_id, sample_id,
        coalesce(
            bool_or(case when type = 'match' then (data ->> 'correct')::boolean end),
            bool_or(case when type = 'metrics' then (data ->> 'choice') = 'Y' end)
        ) as verdict
    from {{log_events}}
    where place = 1
    group by run_id, sample_id
    having verdict is not null
),
pairs as (
    select
        run_id, config ->> 'eval' as eval,
        lag(run_id) over (partition by eval order by created_at, run_id) as baseline_run_id
    from runs
    where job = 'llm_eval' and eval is not null and run_id in (select run_id from verdicts)
    qualify baseline_run_id is not null
)
select
    p.*,
    count(earlier.verdict) as n_shared,
    count(*) filter (later.verdict and not earlier.verdict) as n_fixed,
    count(*) filter (earlier.verdict and not later.verdict) as n_broken,
    (n_fixed - n_broken) / nullif(n_shared, 0) as accuracy_change,
    (n_fixed - n_broken) / sqrt(nullif(n_fixed + n_broken, 0)) as z_score
from pairs p
join verdicts later on later.run_id = p.run_id
left join verdicts earlier on earlier.run_id = p.baseline_run_id and earlier.sample_id = later.sample_id
group by p.run_id, p.eval, p.baseline_run_id
