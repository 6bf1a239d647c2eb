select
    s.sweep_id,
    count(distinct t.run_id) as n_trials,
    count(distinct r.run_id) filter (t.ended) as n_completed,
    count(r.run_id) as n_reports,
    count(r.run_id) filter (logged_at < timestamp '2025-02-15') as n_restored,
    best.run_id as best_run_id,
    best.final_value as best_value
from sweeps s
left join {{objective_trials}} t using (sweep_id)
left join {{trial_reports}} r using (run_id)
left join {{sweep_best_models}} best on best.sweep_id = s.sweep_id
where s.metric is not null
group by all
