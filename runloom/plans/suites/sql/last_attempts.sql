select *, count(*) over (partition by run_id, task) as n_attempts
from (select distinct * from task_results)
qualify row_number() over (partition by run_id, task order by finished_at desc, result_id desc) = 1
