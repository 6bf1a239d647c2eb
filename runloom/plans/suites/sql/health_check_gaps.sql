select
    probe_id, run_id,
    date_diff('microsecond', lag(probed_at) over checks, probed_at) / 1e6 as gap_seconds,
    lag(status_code) over checks as status_before,
    status_code as status_after
from (
    select distinct *
    from server_probes
    where run_id in (select run_id from runs where job = 'suite_checkpoint')
)
window checks as (partition by run_id order by probed_at, probe_id)
qualify gap_seconds > 15
