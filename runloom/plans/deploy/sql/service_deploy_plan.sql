with checked as (
    select
        run_id, config,
        config ->> 'artifact' as artifact,
        [
            p
            for p in [
                case when coalesce(artifact, '') = '' then 'artifact' end,
                case
                    when json_exists(config, '$.log_level')
                        and coalesce(config ->> 'log_level', '') not in (
                            'DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL'
                        )
                        then 'log_level'
                end,
                case when coalesce(config ->> 'model_type', '') not in ('chat', 'code') then 'model_type' end
            ]
            if p is not null
        ] as problems
    from runs
    where job = 'deploy_service'
)
select
    run_id, problems,
    case when problems = [] then coalesce(config ->> 'log_level', 'INFO') end as log_level,
    case
        when problems <> [] then null
        when (config ->> 'update_repo_names') = 'true'
            then artifact.replace('/', '__').replace(':', '__') || '__ensemble'
        else 'ensemble'
    end as model_name,
    case
        when problems = []
            and (config ->> 'build_model') is distinct from 'false'
            and (config ->> 'log_converted_model') is distinct from 'false'
            then replace(split_part(string_split(artifact, '/')[-1], ':', 1), ' ', '-') || '-converted-nim'
    end as converted_artifact
from checked
