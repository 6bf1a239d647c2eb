-- What each run's config says about its evaluation, and its model's price per thousand tokens.
select
    run_id, job,
    config ->> 'eval' as eval,
    config ->> '$.model.name' as model,
    nullif(config ->> '$.model.override_prompt', '') as prompt,
    regexp_extract(config ->> 'registry', '[^:]*$') as registry_version,
    (config ->> 'max_samples')::bigint as max_samples,
    case
        when contains(model, 'gpt-4') then 0.06
        when contains(model, 'gpt-3.5-turbo') then 0.002
        when contains(model, 'ada') then 0.0016
        when contains(model, 'babbage') then 0.0024
        when contains(model, 'curie') then 0.012
        when contains(model, 'davinci') then 0.12
        else 0
    end::double as rate
from runs
