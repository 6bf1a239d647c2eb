with kept as (
    from {{final_points}}
    where trial_no is not null
    qualify row_number() over (partition by sweep_id order by trial_no desc, run_id desc) <= 10
)
select
    run_id,
    (i - 1)::int as objective_no,
    sweep_id,
    objectives[i].name as metric,
    case when objectives[i].goal = 'minimize' then 'Minimize' else 'Maximize' end as direction,
    step,
    round_even((point[i]::varchar::decimal(38, 20) * 100000)::double, 0) / 100000 as value
from (select *, generate_subscripts(point, 1) as i from kept)
