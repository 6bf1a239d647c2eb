with hooks as (
    select run_id, entity || '/' || project as project, created_at, config ->> 'webhook_url' as webhook_url
    from runs
    where job = 'chat_notice' and webhook_url <> ''
),
releases as (
    select distinct
        event_id, artifact, version, event_at,
        length(regexp_extract(md5(event_id::varchar), '^[0-5]*')) + 1 as needed
    from {{model_releases}}
)
select
    event_id,
    artifact || ':v' || version as artifact_ref,
    run_id as hook_run_id,
    webhook_url,
    case when run_id is null then 'no_hook' when needed <= 3 then 'delivered' else 'gave_up' end as status,
    case when run_id is null then 0 else least(needed, 3) end::int as n_attempts
from releases
left join hooks on project = regexp_extract(artifact, '(?s)^(.*)/', 1) and created_at <= event_at
qualify row_number() over (partition by event_id order by created_at desc, run_id desc) = 1
