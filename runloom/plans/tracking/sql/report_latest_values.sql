select
    run_id, metric, entity, project, max(step) as last_step,
    arg_max(value, step) as last_value,
    count(distinct step) as n_values
from metric_history
join runs using (run_id)
where value is not null
group by all
