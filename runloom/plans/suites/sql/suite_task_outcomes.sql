with tasks as (
    select
        run_id, task,
        coalesce(n_attempts, 0) as n_attempts,
        error, error_type,
        case
            when n_attempts is null then 'not_run'
            when success then 'succeeded'
            when not success then 'unsuccessful'
            else 'error'
        end as status
    from (select distinct run_id, unnest(config ->> '$.tasks[*]') as task from runs where job = 'suite_api')
    left join {{last_attempts}} using (run_id, task)
    where task is not null
)
select
    run_id, task, n_attempts, status,
    case when status = 'error' then error end as error,
    status = 'error' and error_type is not distinct from 'DatasetNotFoundError' as gated_hint,
    max((status in ('unsuccessful', 'error'))::int) over (partition by run_id) as exit_code
from tasks
