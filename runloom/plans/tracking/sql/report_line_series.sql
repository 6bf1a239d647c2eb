select
    run_id, step, entity, project, name as run_name,
    row_number() over (partition by run_id order by step) - 1 as point_no,
    value
from (select distinct * from metric_history)
join runs using (run_id)
where metric = 'val_acc' and isfinite(value)
