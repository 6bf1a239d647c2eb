with recursive events as (
    select distinct
        direction, (action = 'use') = (direction = 'downstream') as enters_run,
        run_id, artifact || ':v' || version as version
    from artifact_events, (values ('upstream'), ('downstream')) sides(direction)
    where action in ('use', 'log')
),
edges as (
    select direction, 'run' as kind, version as via, run_id as node from events where enters_run
    union all
    select direction, 'artifact', run_id, version from events where not enters_run
),
starts as (select artifact || ':v' || max(version) as node from {{model_releases}} group by artifact),
walk(start_node, direction, kind, node, distance, via) using key (start_node, direction, kind, node) as (
    select node, unnest(['upstream', 'downstream']), 'artifact', node, 0, null::varchar
    from starts
    union all
    select w.start_node, w.direction, e.kind, e.node, min(w.distance) + 1, min(e.via)
    from walk w
    join edges e on e.direction = w.direction and e.via = w.node and e.kind <> w.kind
    where not exists (
        from recurring.walk known
        where (known.start_node, known.direction, known.kind, known.node) = (w.start_node, w.direction, e.kind, e.node)
    )
    group by all
)
from walk
where distance > 0
