select * exclude (sign)
from (
    select
        run_id, sweep_id, report_no, step, sign,
        sign * min(sign * value) over (
            partition by run_id order by step rows between unbounded preceding and 4 preceding
        ) as best_before,
        sign * min(sign * value) over (partition by run_id order by step rows 3 preceding) as best_recent
    from {{trial_reports}}
)
where sign * best_recent > sign * best_before
qualify row_number() over (partition by run_id order by report_no) = 1
