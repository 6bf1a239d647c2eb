with reports as {{trial_reports}},
thresholds as (
    select
        sweep_id, report_no,
        case when sign > 0 then quantile_cont(value, 0.25) else quantile_cont(value, 0.75) end as threshold
    from reports
    where ended
        and sweep_id in (
            select sweep_id
            from reports
            where ended
            group by sweep_id
            having count(distinct run_id) >= 2
        )
    group by sweep_id, report_no, sign
),
verdicts as (
    select run_id, report_no, best_value, threshold
    from reports
    join thresholds using (sweep_id, report_no)
    where sign * best_value > sign * threshold
    qualify row_number() over (partition by run_id order by report_no) = 1
)
select run_id, sweep_id, report_no is not null as pruned, report_no, best_value, threshold
from {{objective_trials}}
left join verdicts using (run_id)
where state = 'running'
