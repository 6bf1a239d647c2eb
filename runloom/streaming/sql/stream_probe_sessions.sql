with checks as (
    select *, date_diff('microsecond', lag(probed_at) over in_order, probed_at) / 1e6 as gap
    from (select distinct * from server_probes)
    where run_id in (select run_id from runs where job = 'suite_checkpoint')
    window in_order as (partition by run_id order by probed_at, probe_id)
),
numbered as (
    select *, count(*) filter (gap > 15) over (partition by run_id order by probed_at, probe_id) as session_no
    from checks
)
select
    first(probe_id order by probed_at, probe_id) as first_probe_id,
    run_id,
    count(*) as n_probes,
    count(*) filter (status_code between 200 and 299) as n_healthy,
    date_diff('microsecond', min(probed_at), max(probed_at)) / 1e6 as duration_seconds,
    first(gap order by probed_at, probe_id) as gap_seconds
from numbered
group by run_id, session_no
