-- Each run with the log events that its artifact reference matches, if any.
select
    r.*, e.artifact,
    string_split(e.artifact, '/')[-1] as artifact_name,
    e.version, e.artifact_type, e.event_at, e.event_id, e.description, e.aliases, e.commit_hash
from (
    select
        *,
        regexp_extract(
            config ->> 'artifact', '(?s)^(?:artifact://)?(.*):([^:]*)$', ['artifact', 'label']
        ) as named
    from runs
) r
left join artifact_events e
    on e.action = 'log'
        and e.artifact = named.artifact
        and (named.label in ('latest', 'v' || e.version) or list_contains(e.aliases, named.label))
