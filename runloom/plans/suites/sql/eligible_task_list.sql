with tasks as (
    select path, unnest(item ->> '$.tasks[*].name') as task
    from (select path, unnest(body -> '$[*]') as item from config_files where kind = 'task_listing')
    where not json_exists(item, '$.metadata.sandbox')
)
select path, row_number() over (partition by path order by task) as position, task
from tasks
where task <> '' and not exists (from {{listed_names}} n where n.path = 'lists/blocked_tasks' and name = task)
