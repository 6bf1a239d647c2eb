select
    run_id,
    max(version) filter (event_at <= created_at) as version_at_start,
    max(version) as version_now,
    coalesce(version_at_start <> version_now, false) as moved
from {{referenced_versions}}
where (config ->> 'artifact') is not null
group by run_id
