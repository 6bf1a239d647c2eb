-- The leaves of every event's payload.
with recursive nodes as (
    select run_id, line_no, type as event_type, []::varchar[] as keys, []::bigint[] as places, data as value
    from {{log_events}}
    where json_type(data) = 'OBJECT'
    union all
    select run_id, line_no, event_type, list_append(keys, e.key), list_append(places, e.id::bigint), e.value
    from (from nodes where json_type(value) = 'OBJECT') n, json_each(n.value) e
)
select *, array_to_string(keys, '.') as field
from nodes
where json_type(value) <> 'OBJECT'
