-- Each top-level key of a registry file, with the args of the entry that its id names.
with entries as (
    select f.path as registry_path, e.key, e.id as place, e.value
    from config_files f, json_each(f.body) e
    where f.kind = 'eval_registry'
)
select e.registry_path, e.key as eval_name, e.place, e.value ->> 'id' as eval_id, target.value -> 'args' as args
from entries e
left join entries target on target.registry_path = e.registry_path and target.key = (e.value ->> 'id')
