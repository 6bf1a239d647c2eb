select
    model, count(*) as n_calls,
    count(
        distinct case
            when json_type(data -> 'prompt') = 'ARRAY'
                then to_json(from_json(data -> 'prompt', '[{"role": "varchar", "content": "varchar"}]'))
            else to_json(data ->> 'prompt')
        end
    ) as n_prompts
from {{log_events}}
join {{run_settings}} using (run_id)
where type = 'sampling' and (data ->> 'prompt') is not null and model is not null
group by model
