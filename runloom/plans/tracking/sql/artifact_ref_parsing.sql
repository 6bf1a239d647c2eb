with parsed as (
    select
        run_id,
        coalesce(config ->> 'artifact', config ->> 'artifact_path') as ref,
        regexp_extract(
            regexp_replace(ref, '^artifact://', ''),
            '^([^/:]+)/([^/:]+)/([^/:]+):([^/:]+)$',
            ['entity', 'project', 'name', 'label']
        ) as parts
    from runs
)
select
    run_id, ref,
    parts.label <> '' as valid,
    nullif(parts.entity, '') as entity,
    nullif(parts.project, '') as project,
    nullif(parts.name, '') as name,
    case when regexp_full_match(parts.label, 'v[0-9]{1,9}') then parts.label[2:]::int end as version,
    case when version is null then nullif(parts.label, '') end as alias
from parsed
where ref is not null
