from {{referenced_versions}}
qualify row_number() over (partition by run_id order by version desc, event_id) = 1
