select run_id, sweep_id, point
from {{final_points}}
where run_id not in (select worse from {{dominations}})
