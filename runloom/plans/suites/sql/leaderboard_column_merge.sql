select
    entity, project, evaluation_ref, metric_path, 'output' as scorer_name, false as should_minimize,
    first(result_id order by finished_at, result_id) as first_result_id,
    last(result_id order by finished_at, result_id) as last_result_id,
    row_number() over (
        partition by entity, project order by min(finished_at), first_result_id, metric_path
    ) as position
from {{leaderboard_entries}}
group by entity, project, evaluation_ref, metric_path
