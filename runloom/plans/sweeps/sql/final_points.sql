-- The point of each ended trial of a multi-objective sweep; in losses, lower is better.
with objectives as (
    select sweep_id, objectives, unnest(objectives) as objective, generate_subscripts(objectives, 1) as place
    from sweeps
    where metric is null
        and len(objectives) >= 2
        and len([o for o in objectives if o.name <> '' and o.goal <> '']) = len(objectives)
)
select
    r.run_id, sweep_id, trial_no, objectives, step,
    list(value order by place) as point,
    list(case when objective.goal = 'minimize' then value else -value end order by place) as losses
from runs r
join objectives using (sweep_id)
join (select distinct * from metric_history) h on h.run_id = r.run_id and h.metric = objective.name
where state not in ('pending', 'running') and isfinite(value)
group by r.run_id, sweep_id, trial_no, objectives, step
having count(*) = len(objectives)
qualify step = max(step) over (partition by r.run_id)
