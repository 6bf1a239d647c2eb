with recursive dominations as {{dominations}},
chains as (
    select run_id, sweep_id, 1 as length
    from {{final_points}}
    union
    select worse, sweep_id, length + 1
    from chains
    join dominations on better = run_id
)
select run_id, sweep_id, max(length) as front
from chains
group by all
