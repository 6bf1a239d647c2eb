select
    run_id, metric, count(*) as n_points,
    count(*) - count(value) as n_missing,
    max(step) as last_step,
    arg_max_null(value, step) as last_value
from (select distinct * from metric_history)
group by all
