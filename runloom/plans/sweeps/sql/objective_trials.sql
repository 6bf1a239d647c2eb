select
    r.*, s.metric,
    case when s.goal = 'minimize' then 1 else -1 end as sign,
    r.state not in ('pending', 'running') as ended
from runs r
join sweeps s using (sweep_id)
where s.metric is not null
