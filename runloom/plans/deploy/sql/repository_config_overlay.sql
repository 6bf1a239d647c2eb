with recursive layers as (
    select
        run_id,
        unnest([1, 2, 3]) as place,
        unnest(['base', 'version', 'override']) as layer,
        unnest(
            [body::json, to_json({version_policy: {specific: {versions: [version]}}}), config -> 'overrides']
        ) as document
    from {{resolved_artifacts}} r
    left join config_files
        on path = (config ->> 'bucket') || '/' || (config ->> 'repo_path') || '/' || artifact_name || '/config'
    where job = 'deploy_repository' and version is not null
),
top_keys as (
    select run_id, e.key as path, layer, e.value
    from layers, json_each(document) e
    where json_type(document) = 'OBJECT'
    qualify row_number() over (partition by run_id, e.key order by place desc) = 1
),
nodes as (
    from top_keys
    union all
    select run_id, n.path || '/' || e.key, layer, e.value
    from (from nodes where json_type(value) in ('OBJECT', 'ARRAY')) n, json_each(n.value) e
)
select
    run_id, path, layer,
    case when json_type(value) not in ('BIGINT', 'UBIGINT', 'DOUBLE') then value ->> '$' end as text_value,
    case when json_type(value) in ('BIGINT', 'UBIGINT', 'DOUBLE') then value::double end as number_value
from nodes
where json_type(value) not in ('OBJECT', 'ARRAY') or value::varchar in ('{}', '[]')
