select
    t.run_id, t.sweep_id, t.trial_no,
    case when not t.ended then 'RUNNING' when count(value) > 0 then 'COMPLETE' else 'FAIL' end as outcome,
    count(value) as n_reports,
    arg_max(r.best_value, step) as best_value,
    case when t.ended then arg_max(value, step) end as final_value
from {{objective_trials}} t
left join {{trial_reports}} r using (run_id)
group by t.run_id, t.sweep_id, t.trial_no, t.ended
