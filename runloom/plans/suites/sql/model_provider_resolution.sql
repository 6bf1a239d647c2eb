with models as (
    select
        run_id,
        config ->> '$.model.model_name' as model,
        case when contains(model, '/') then lower(split_part(model, '/', 1)) end as provider
    from runs
    where job = 'suite_api'
),
judged as (
    select
        *,
        case
            when coalesce(model, '') = '' then 'missing'
            when provider is null then 'invalid'
            when provider in (select name from {{listed_names}} where path = 'lists/providers') then 'native'
            else 'compatible'
        end as status
    from models
)
select
    run_id, status, provider,
    case status when 'native' then model when 'compatible' then 'openai-api/' || model end as resolved_name,
    case
        when resolved_name like 'openai-api/%'
            then replace(upper(split_part(resolved_name, '/', 2)), '-', '_') || '_BASE_URL'
    end as base_url_var
from judged
