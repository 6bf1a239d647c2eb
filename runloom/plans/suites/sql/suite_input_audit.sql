with suites as (
    select
        run_id, config,
        from_json(config -> 'tasks', '["varchar"]') as tasks,
        json_type(config -> 'limit') as limit_type,
        case when limit_type in ('BIGINT', 'UBIGINT', 'DOUBLE') then (config ->> 'limit')::double end as number
    from runs
    where job = 'suite_api'
)
select run_id, 'tasks' as field, 'missing' as problem
from suites
where tasks is null
union
select run_id, 'tasks', 'too_few'
from suites
where len(tasks) = 0
union
select run_id, 'tasks', 'too_many'
from suites
where len(tasks) > 4
union
select run_id, 'tasks', 'not_allowed'
from (select run_id, unnest(tasks) as task from suites)
where not exists (from {{listed_names}} where path = 'lists/allowed_tasks' and name = task)
union
select run_id, 'limit', 'not_integer'
from suites
where limit_type <> 'NULL' and (number is null or number <> floor(number))
union
select run_id, 'limit', 'negative'
from suites
where number = floor(number) and number < 0
union
select run_id, field, 'missing'
from suites, unnest(['model.model_name', 'model.base_url', 'model.api_key_var']) f(field)
where coalesce(config ->> ('$.' || field), '') = ''
