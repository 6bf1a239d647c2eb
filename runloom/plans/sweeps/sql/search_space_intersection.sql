with finished as (
    select *, count(*) over (partition by sweep_id) as n_trials
    from runs
    where sweep_id is not null and state = 'finished'
)
select sweep_id, p.name as param, p.dist, n_trials
from (select *, unnest(params) as p from finished)
where p.name is not null and p.dist is not null
group by all
having count(distinct run_id) = n_trials
