with given as (
    select
        run_id,
        json_extract(config, case job when 'llm_eval' then '$.model' else '$.artifact_path' end) as setting,
        case when json_type(setting) = 'VARCHAR' then nullif(setting ->> '$', '') end as reference,
        regexp_extract(reference, '(?s)^(?:artifact://)?(.*):([^:]*)$', ['artifact', 'label']) as named
    from runs
    where job in ('llm_eval', 'suite_checkpoint')
),
resolved as (
    select given.run_id, setting, reference, e.artifact, max(e.version) as version
    from given
    left join artifact_events e
        on e.action = 'log'
            and e.artifact = named.artifact
            and (named.label in ('latest', 'v' || e.version) or list_contains(e.aliases, named.label))
    group by all
),
judged as (
    select
        run_id, version, try_cast(content as json) as stored,
        case
            when json_type(setting) = 'OBJECT' then 'inline'
            when reference is null then 'no_model'
            when version is null then 'unknown_artifact'
            when path is null then 'no_spec_file'
            when json_type(stored) = 'OBJECT' then 'artifact'
            else 'bad_spec'
        end as status,
        case status when 'inline' then setting when 'artifact' then stored end as spec
    from resolved
    left join (select distinct * from artifact_files where path = 'model_spec.json') using (artifact, version)
)
select
    run_id, status, version,
    case when json_type(spec, '$.name') = 'VARCHAR' then spec ->> 'name' end as model,
    case when json_type(spec, '$.override_prompt') = 'VARCHAR' then spec ->> 'override_prompt' end as override_prompt
from judged
