with endings as (
    select *, run_id in (select run_id from {{objective_values}}) as good
    from {{objective_trials}}
    where finished_at is not null
),
islands as (
    select
        *,
        not good and state = 'finished' as misconfigured,
        row_number() over in_order as place,
        sum(good::int) over in_order as island
    from endings
    window in_order as (partition by sweep_id order by finished_at, run_id)
),
streaks as (
    select *, (sum(misconfigured::int) over (partition by sweep_id, island order by place))::bigint as streak
    from islands
)
select *, min(place) filter (streak = 3) over (partition by sweep_id) as stop_place
from streaks
