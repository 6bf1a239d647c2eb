with reports as {{trial_reports}},
medians as (
    select sweep_id, report_no, median(value) as middle from reports where ended group by sweep_id, report_no
),
firings as (
    select reports.*, case when patience >= 0 then patience else 3 end as wait
    from reports
    join medians using (sweep_id, report_no)
    left join sweep_settings using (sweep_id)
    where state = 'running' and sign * value > sign * middle
),
judged as (
    select
        fired.run_id, fired.report_no,
        min(own.sign * own.value) filter (own.report_no < fired.report_no - fired.wait)
            < min(own.sign * own.value) filter (own.report_no >= fired.report_no - fired.wait) as stalled
    from firings fired
    join reports own on own.run_id = fired.run_id and own.report_no <= fired.report_no
    group by fired.run_id, fired.report_no
)
select run_id, sweep_id, min(report_no) as rule_at, min(report_no) filter (stalled) as pruned_at
from {{objective_trials}}
left join judged using (run_id)
where state = 'running'
group by run_id, sweep_id
