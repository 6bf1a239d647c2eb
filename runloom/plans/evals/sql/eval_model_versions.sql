with uses as (
    select
        run_id, entity, project, model,
        sha256(sha256(model) || sha256(coalesce(prompt, ''))) as digest,
        min((created_at, run_id)) over (partition by entity, project, model, prompt) as first_use
    from {{run_settings}}
    join runs using (run_id, job)
    where job = 'llm_eval' and model is not null
)
select * exclude (first_use), dense_rank() over (partition by entity, project order by first_use) - 1 as version
from uses
