with checked as (
    select
        *,
        config ->> 'framework' as framework,
        config ->> 'repo_path' as root,
        case
            when version is null then 'unknown_artifact'
            when (config ->> 'server_url') is null or (config ->> 'bucket') is null or root is null
                then 'missing_settings'
            when framework in ('pytorch', 'tensorflow', 'ensemble') then 'ok'
            else 'unsupported_framework'
        end as status
    from {{resolved_artifacts}}
    where job = 'deploy_repository'
)
select
    run_id, status,
    case when status = 'ok' then version end as version,
    case
        when status <> 'ok' then null
        when framework = 'ensemble' then root
        else concat(
            root, '/', artifact_name, '/', version,
            case when framework = 'tensorflow' then '/model.savedmodel' end
        )
    end as remote_path
from checked
