select
    sweep_id,
    case
        when bool_or(action = 'stop') then 'stopped' when bool_or(action like 'fail%') then 'failed' else 'open'
    end as state,
    min(command_id) filter (action = 'stop' or action like 'fail%') as closed_by,
    count(*) filter (action = 'start') as n_started,
    count(*) filter (action = 'duplicate') as n_duplicates,
    count(*) filter (action = 'ignored') as n_ignored
from {{sweep_command_dispatch}}
group by sweep_id
