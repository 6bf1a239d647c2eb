select
    sweep_id, run_id,
    count(distinct command_id) as n_commands,
    first(command_id order by issued_at, command_id) as first_command_id,
    first(worker_id order by issued_at, command_id) as worker_id
from agent_commands
where type in ('run', 'resume') and run_id <> '' and run_id not in (select run_id from runs)
group by all
