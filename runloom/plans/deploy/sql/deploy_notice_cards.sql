select
    run_id,
    concat('Trigger: ', config ->> 'title') as title,
    config ->> 'color' as color,
    r.artifact_name || ':v' || version as artifact_name,
    version, description, aliases, commit_hash,
    concat(
        'https://hub.example/',
        regexp_replace(artifact, '/?[^/]*$', ''),
        '/artifacts/', artifact_type, '/', r.artifact_name, '/v', version
    ) as link
from {{resolved_artifacts}} r
where job = 'chat_notice' and version is not null
