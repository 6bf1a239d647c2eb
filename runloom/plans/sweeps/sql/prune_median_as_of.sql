with reports as (
    select run_id, sweep_id, sign, report_no, value, best_value, logged_at, finished_at
    from {{trial_reports}}
),
peers as (
    select run_id, sweep_id, finished_at, list(value order by report_no) as reported
    from reports
    group by all
)
select r.run_id, r.sweep_id, r.report_no, r.best_value, median(p.reported[r.report_no + 1]) as threshold
from reports r
join peers p on p.sweep_id = r.sweep_id and p.run_id <> r.run_id and p.finished_at < r.logged_at
group by r.run_id, r.sweep_id, r.report_no, r.best_value, r.sign
having count(*) >= 5 and r.sign * r.best_value > r.sign * threshold
qualify row_number() over (partition by r.run_id order by r.report_no) = 1
