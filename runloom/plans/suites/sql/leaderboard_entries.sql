select
    r.entity, r.project, t.evaluation_ref,
    scorer.key || '.' || named.key as metric_path,
    t.model, t.finished_at, t.result_id,
    (named.value ->> '$')::double as value
from task_results t
join runs r using (run_id), json_each(t.summary -> 'output') scorer, json_each(scorer.value) named
where t.success
    and t.evaluation_ref is not null
    and (r.config ->> 'create_leaderboard') is distinct from 'false'
    and not contains(named.key, 'err')
