from {{objective_trials}}
join (select distinct * from metric_history) using (run_id, metric)
where value is not null
