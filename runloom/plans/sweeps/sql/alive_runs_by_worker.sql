select sweep_id, worker_id, count(*) as n_alive, list(run_id order by run_id) as run_ids
from runs
where sweep_id is not null and state in ('pending', 'running')
group by all
