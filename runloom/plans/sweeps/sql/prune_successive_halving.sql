with recursive reports as (select run_id, sweep_id, report_no, sign * value as loss from {{trial_reports}}),
contests as (
    select run_id, sweep_id, 0 as rung, 0::bigint as report_no, true as passed
    from reports
    where report_no = 0
    union all
    select
        c.run_id, c.sweep_id, c.rung + 1, r.report_no,
        row_number() over (
            partition by c.sweep_id order by loss, c.run_id
        ) <= greatest(1, count(*) over (partition by c.sweep_id) // 4)
    from contests c
    join reports r on r.run_id = c.run_id and r.report_no = greatest(1, 4 * c.report_no)
    where passed
)
select
    run_id, sweep_id, max(rung) filter (passed) as rungs_passed, max(report_no) filter (not passed) as pruned_at
from contests
group by all
