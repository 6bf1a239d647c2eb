with recursive nodes as (
    select path as registry_path, repo, []::varchar[] as keys, body::json as value, false as is_job
    from config_files
    where kind = 'job_registry'
    union all
    select
        registry_path, repo, list_append(keys, e.key), e.value,
        list_has_all(json_keys(e.value), ['name', 'desc'])
    from (from nodes where not is_job) n, json_each(n.value) e
    where e.type = 'OBJECT'
)
select *, array_to_string(keys, '/') as job_dir, keys[-1] as job
from nodes
where is_job
