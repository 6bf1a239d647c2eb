with recursive axes as (
    select sweep_id, list(param order by place) as names, list(choices order by place) as lists
    from {{named_parameters}}
    group by sweep_id
    having bool_and(choices is not null)
),
combinations as (
    select *, []::bigint[] as picks
    from axes
    union all
    select sweep_id, names, lists, list_append(picks, unnest(generate_series(1, len(lists[len(picks) + 1]))))
    from combinations
    where len(picks) < len(lists)
),
numbered as (
    select *, row_number() over (partition by sweep_id order by picks) - 1 as grid_no
    from combinations
    where len(picks) = len(lists)
)
select sweep_id, grid_no, names[i] as param, lists[i][picks[i]] as value
from (select *, generate_subscripts(names, 1) as i from numbered)
