with losses as (
    select run_id, sweep_id, front, unnest(losses) as loss, generate_subscripts(losses, 1) as objective
    from {{final_points}}
    join {{pareto_front_ranks}} using (run_id, sweep_id)
),
gaps as (
    select
        *,
        lead(loss) over in_order - lag(loss) over in_order as gap,
        max(loss) over whole_front - min(loss) over whole_front as extent
    from losses
    window
        whole_front as (partition by sweep_id, front, objective),
        in_order as (partition by sweep_id, front, objective order by loss, run_id)
),
trials as (
    select
        run_id, sweep_id, front,
        round(
            sum(case when gap is null then 'infinity'::double when extent > 0 then gap / extent else 0 end), 12
        ) as crowding
    from gaps
    group by all
)
select
    *,
    row_number() over (partition by sweep_id order by front, crowding desc, run_id) as place,
    place <= 50 as selected
from trials
