with primes as (
    select n as base, row_number() over (order by n) as dimension
    from range(2, 1000) t(n)
    where not exists (from range(2, 32) f(d) where d < n and n % d = 0)
),
ranges as (
    select *, row_number() over (partition by sweep_id order by place) as dimension
    from {{named_parameters}}
    where choices is null and not broken
),
points as (
    select *, list_sum([floor((trial_no + 1) / pow(base, k)) % base / pow(base, k + 1) for k in range(32)]) as u
    from (select *, unnest(range(run_cap)) as trial_no from ranges join primes using (dimension))
)
select
    sweep_id, trial_no, param, u,
    case
        when log and is_int then round(min * pow(max / min, u))
        when log then min * pow(max / min, u)
        when spacing is not null then min + spacing * floor(u * (floor((max - min) / spacing) + 1) + 1e-9)
        else min + u * (max - min)
    end as value
from points
