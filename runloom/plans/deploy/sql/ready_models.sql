with indexes as (
    from server_probes
    where models is not null
    qualify row_number() over (partition by run_id order by probed_at desc, probe_id desc) = 1
)
select run_id, name, count(distinct number) as n_versions, max(number) as latest_version
from (
    select *, case when regexp_full_match(version, '[0-9]{1,9}') then version::int end as number
    from (select run_id, unnest(models, recursive := true) from indexes)
)
where name is not null and state = 'READY'
group by all
