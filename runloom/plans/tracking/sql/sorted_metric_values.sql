select entity, project, metric, list(value order by value) as sorted_values
from (select distinct * from metric_history)
join runs using (run_id)
where isfinite(value)
group by all
