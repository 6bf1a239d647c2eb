with wishes as (
    select
        sweep_id,
        case
            when metric is not null then [metric]
            else list_sort(list_distinct([o.name for o in objectives if o.name <> '']))
        end as wanted
    from sweeps
)
select run_id, sweep_id, wanted, list_sort(list(distinct metric)) as logged, max(step) as last_step
from runs
join wishes using (sweep_id)
join metric_history using (run_id)
where len(wanted) > 0
group by run_id, sweep_id, wanted
having not list_has_any(wanted, logged)
