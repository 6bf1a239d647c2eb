with logged as (
    select *, bool_and(isfinite(value)) over (partition by run_id order by step) as counts
    from {{objective_values}}
)
select
    t.run_id,
    case
        when bool_or(not counts) then 'PRUNED' when count(value) > 0 then 'COMPLETE' else 'FAIL'
    end as outcome,
    count(*) filter (counts) as n_values,
    arg_min(value, t.sign * value) filter (counts) as best_value,
    arg_max(value, step) filter (counts) as last_value
from {{objective_trials}} t
left join logged using (run_id)
group by t.run_id, t.ended
having t.ended or outcome = 'PRUNED'
