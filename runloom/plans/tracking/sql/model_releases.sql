from artifact_events
where action = 'log' and artifact_type = 'model' and list_contains(aliases, 'production')
