select
    sweep_id, run_cap, place, p.*,
    case when len(p.values) > 0 then p.values when p.value is not null then [p.value] end as choices,
    choices is null and not coalesce(p.min <= p.max and (p.log is not true or p.min > 0), false) as broken,
    case when p.step > 0 then p.step when p.is_int then 1 end as spacing
from (select *, unnest(parameters) as p, generate_subscripts(parameters, 1) as place from sweeps)
where p.param <> ''
qualify row_number() over (partition by sweep_id, p.param order by place) = 1
