with requests as (
    select
        run_id, config,
        greatest(coalesce((config ->> '$.retry.attempts')::int, 3), 1) as allowed,
        length(regexp_extract(md5(run_id), '^[0-5]*')) + 1 as needed,
        case when job = 'workflow_dispatch' then nullif(config ->> 'owner', '') || '/' else '' end
            || nullif(config ->> 'repo', '') as repo,
        coalesce(
            repo <> ''
                and (config ->> 'ref') <> ''
                and (config ->> 'workflow') <> ''
                and (config ->> 'inputs') is not null,
            false
        ) as valid
    from runs
    where job in ('webhook', 'workflow_dispatch')
)
select
    run_id,
    case when not valid then 'invalid' when needed <= allowed then 'delivered' else 'gave_up' end as status,
    case
        when valid then '/repos/' || repo || '/actions/workflows/' || (config ->> 'workflow') || '/dispatches'
    end as endpoint,
    case when valid then config ->> 'ref' end as ref,
    case
        when valid then json_object('ref', config ->> 'ref', 'inputs', config -> 'inputs')::varchar
    end as payload,
    case when valid then least(needed, allowed) else 0 end::int as n_attempts
from requests
