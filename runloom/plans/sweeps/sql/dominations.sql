with points as {{final_points}}
select a.run_id as better, b.run_id as worse
from points a
join points b using (sweep_id)
where a.losses <> b.losses and list_bool_and([pair[1] <= pair[2] for pair in list_zip(a.losses, b.losses)])
