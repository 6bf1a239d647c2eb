with ended as (from {{objective_trials}} where finished_at is not null),
logged as (
    select
        run_id, sign, value, logged_at, step,
        lead(logged_at, 1, finished_at) over (partition by run_id order by logged_at, step)
            > logged_at + interval 7 days as falls_silent
    from {{objective_values}}
    where logged_at <= finished_at
),
remembered as (
    from logged
    qualify not bool_or(falls_silent) over (partition by run_id order by logged_at desc, step desc)
),
judged as (
    select *, bool_and(isfinite(value)) over (partition by run_id order by logged_at, step) as counts
    from remembered
)
select
    run_id,
    case when not bool_and(counts) then 'PRUNED' when count(value) > 0 then 'COMPLETE' else 'FAIL' end as outcome,
    finished_at as closed_at,
    count(*) filter (counts) as n_values,
    arg_min(value, value * judged.sign) filter (counts) as best_value,
    last(value order by logged_at, step) filter (counts) as last_value
from ended
left join judged using (run_id)
group by run_id, finished_at
