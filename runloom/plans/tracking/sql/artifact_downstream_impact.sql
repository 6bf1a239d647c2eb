with events as (select *, artifact || ':v' || version as node from artifact_events),
reached as (
    select ancestor as source, node, depth
    from {{artifact_upstream_lineage}}
    union
    select node, node, 0
    from events
)
select
    source as node,
    count(distinct r.node) - 1 as n_descendants,
    max(depth) as max_depth,
    count(distinct run_id) as n_runs
from reached r
left join events e on e.node = r.node and e.action = 'use'
where source in (select node from events where artifact_type = 'dataset')
group by source
