select
    sweep_id, run_id, final_value, params,
    (
        select last('artifact://' || artifact || ':v' || version order by event_at, event_id)
        from artifact_events e
        where e.run_id = t.run_id and action = 'log' and artifact_type = 'model'
    ) as model_ref
from {{sweep_trial_outcomes}} t
join {{objective_trials}} using (run_id, sweep_id)
where outcome = 'COMPLETE'
qualify row_number() over (partition by sweep_id order by sign * final_value, run_id) = 1
