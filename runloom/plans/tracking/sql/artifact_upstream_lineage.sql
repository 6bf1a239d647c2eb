with recursive events as (
    select distinct run_id, action, artifact || ':v' || version as node
    from artifact_events
),
edges as (
    select distinct used.node as source, logged.node as target
    from events used
    join events logged using (run_id)
    where used.action = 'use' and logged.action = 'log'
),
paths(node, ancestor, depth) using key (node, ancestor) as (
    select target, source, 1
    from edges
    union all
    select distinct e.target, p.ancestor, p.depth + 1
    from paths p
    join edges e on e.source = p.node
    where not exists (from recurring.paths known where known.node = e.target and known.ancestor = p.ancestor)
)
from paths
where node <> ancestor
