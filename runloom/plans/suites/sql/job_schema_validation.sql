with suites as (
    select run_id, job, coalesce(config, '{}')::json as config
    from runs
    where job in ('suite_api', 'suite_checkpoint')
),
fields(only_job, path, wanted, is_required) as (
    values
        (null, 'tasks', 'ARRAY', true),
        (null, 'limit', 'INTEGER', false),
        (null, 'create_leaderboard', 'BOOLEAN', false),
        ('suite_api', 'model', 'OBJECT', false),
        ('suite_api', 'model.model_name', 'VARCHAR', true),
        ('suite_api', 'model.base_url', 'VARCHAR', true),
        ('suite_api', 'model.api_key_var', 'VARCHAR', true),
        ('suite_checkpoint', 'artifact_path', 'VARCHAR', true)
),
places as (
    select suites.*, path, wanted, is_required
    from suites
    join fields on coalesce(only_job, job) = job
    where path not like 'model.%' or coalesce(json_type(config -> 'model'), 'NULL') in ('NULL', 'OBJECT')
    union all
    select *, 'tasks[' || unnest(range(json_array_length(config -> 'tasks')::bigint)) || ']', 'VARCHAR', true
    from suites
),
found as (
    select
        *,
        coalesce(json_type(config, '$.' || path), 'NULL') as kind,
        json_extract_string(config, '$.' || path) as text,
        case when kind in ('BIGINT', 'UBIGINT', 'DOUBLE') then text::double end as number
    from places
)
select
    run_id, path, job,
    case
        when is_required and (kind = 'NULL' or text = '') then 'required'
        when kind = 'NULL' then null
        when wanted <> case when number % 1 = 0 then 'INTEGER' else kind end then 'type'
        when path = 'tasks' and json_array_length(config -> 'tasks') < 1 then 'minItems'
        when path = 'tasks' and json_array_length(config -> 'tasks') > 4 then 'maxItems'
        when number < 0 then 'minimum'
        when path like 'tasks[%' and name is null then 'enum'
    end as rule
from found
left join (select distinct name from {{listed_names}} where path = 'lists/allowed_tasks') on name = text
where rule is not null
