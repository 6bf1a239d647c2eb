with checked as (
    select
        *,
        coalesce((config ->> 'framework') in ('tensorflow', 'pytorch'), false) as supported,
        [
            s
            for s in ['artifact', 'bucket', 'framework_version', 'instance_type', 'python_version', 'role']
            if supported
                and (s <> 'python_version' or (config ->> 'framework') = 'pytorch')
                and coalesce(config ->> s, '') = ''
        ] as missing,
        case
            when not supported then 'unsupported_framework'
            when len(missing) > 0 then 'missing_settings'
            when version is null then 'unknown_artifact'
            else 'ok'
        end as status,
        artifact_name || '-' || version as stem
    from {{resolved_artifacts}}
    where job = 'deploy_endpoint'
)
select
    run_id, status, missing,
    case when status = 'ok' then version end as version,
    case
        when status = 'ok' then (config ->> 'bucket') || '/' || stem || '/' || stem || '.tar.gz'
    end as upload_path
from checked
