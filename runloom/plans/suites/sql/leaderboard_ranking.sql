select
    *, rank() over (partition by entity, project, evaluation_ref, metric_path order by value desc) as model_rank
from (
    select
        entity, project, evaluation_ref, metric_path, model,
        last(value order by finished_at, result_id) as value
    from {{leaderboard_entries}}
    where value is not null
    group by all
)
