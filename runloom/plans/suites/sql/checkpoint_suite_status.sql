with tasks as (
    select run_id, count(*) as n, list(task order by task) filter (success is not true) as failed
    from {{last_attempts}}
    group by run_id
)
select
    run_id,
    concat_ws('-', 'evals', run_id, project, entity)
        .replace('_', '-')
        .lower()
        .regexp_replace('[^a-z0-9-]', '', 'g')
        .regexp_replace('-+', '-', 'g')
        .substr(1, 63)
        .regexp_replace('^-|-$', '', 'g') as endpoint,
    case
        when not exists (
            from server_probes p
            where p.run_id = r.run_id
                and status_code between 200 and 299
                and probed_at >= created_at
                and probed_at < created_at + interval 900 seconds
        )
            then 'server_timeout'
        when coalesce(config ->> 'artifact_path', '') = '' then 'no_artifact'
        when failed is not null then 'tasks_failed'
        else 'ok'
    end as status,
    coalesce(n, 0) as n_tasks,
    coalesce(failed, []) as failed_tasks
from runs r
left join tasks using (run_id)
where job = 'suite_checkpoint'
