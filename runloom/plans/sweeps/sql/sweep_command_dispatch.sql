with commands as (
    select distinct
        *,
        case
            when type in ('stop', 'exit') then 'stop'
            when coalesce(type, '') not in ('run', 'resume') then 'fail_unknown_type'
            when coalesce(run_id, '') = '' then 'fail_no_run_id'
        end as closing
    from agent_commands
)
select
    command_id, sweep_id, worker_id, run_id,
    case
        when count(closing) over (
            partition by sweep_id
            order by issued_at, command_id rows between unbounded preceding and 1 preceding
        ) > 0
            then 'ignored'
        when closing is not null then closing
        when row_number() over (partition by sweep_id, run_id order by issued_at, command_id) > 1
            then 'duplicate'
        else 'start'
    end as action
from commands
