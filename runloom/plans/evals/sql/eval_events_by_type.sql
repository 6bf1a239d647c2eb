select run_id, event_type, n_events, n_samples, coalesce(fields, []) as payload_columns
from (
    select run_id, type as event_type, count(*) as n_events, count(distinct sample_id) as n_samples
    from {{log_events}}
    group by all
)
left join (
    select run_id, event_type, list_sort(list(distinct field)) as fields
    from {{payload_nodes}}
    group by all
) using (run_id, event_type)
