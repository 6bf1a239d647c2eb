select
    run_id, sweep_id,
    'trial-' || (trial_no + 1) as trial_label,
    n_reports,
    round_even((best_value::varchar::decimal(38, 20) * 100000)::double, 0) / 100000 as best
from {{sweep_trial_outcomes}}
where outcome = 'COMPLETE' and trial_no is not null
qualify row_number() over (partition by sweep_id order by trial_no desc, run_id desc) <= 10
