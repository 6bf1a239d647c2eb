with ranking as (
    select *, count(distinct model) over board as n_models, count(distinct metric_path) over board as n_metrics
    from {{leaderboard_ranking}}
    window board as (partition by entity, project, evaluation_ref)
),
models as (
    select
        entity, project, evaluation_ref, model,
        list({metric_path: metric_path, value: value, model_rank: model_rank} order by metric_path) as cells,
        (sum(model_rank) + (n_metrics - count(*)) * n_models) / n_metrics as mean_rank
    from ranking
    group by entity, project, evaluation_ref, model, n_models, n_metrics
)
select *, rank() over (partition by entity, project, evaluation_ref order by mean_rank) as place
from models
