with reports as {{trial_reports}},
thresholds as (
    select sweep_id, step, median(value) as threshold
    from reports
    where ended
        and sweep_id in (
            select sweep_id
            from reports
            where ended
            group by sweep_id
            having count(distinct run_id) >= 5
        )
    group by all
)
select run_id, sweep_id, step, best_value, threshold
from reports
join thresholds using (sweep_id, step)
where state = 'running' and sign * best_value > sign * threshold
qualify row_number() over (partition by run_id order by step) = 1
