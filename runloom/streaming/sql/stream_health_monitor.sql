with probes as (
    select
        r.run_id, created_at, probe_id, probed_at,
        min(probed_at) filter (status_code between 200 and 299) over (partition by r.run_id) as healthy_at
    from runs r
    left join server_probes p
        on p.run_id = r.run_id and probed_at >= created_at and probed_at < created_at + interval 900 seconds
    where job = 'suite_checkpoint'
)
select
    run_id,
    case
        when healthy_at is not null then 'healthy'
        when (select max(probed_at) from server_probes) >= created_at + interval 900 seconds then 'timed_out'
        else 'waiting'
    end as status,
    date_diff('microsecond', created_at, healthy_at) / 1e6 as wait_seconds,
    count(distinct probe_id) filter (healthy_at is null or probed_at < healthy_at) as n_failed
from probes
group by run_id, created_at, healthy_at
