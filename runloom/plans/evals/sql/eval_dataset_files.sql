select
    registry_path, eval_name, a.key as arg, eval_id,
    a.value ->> '$' as sample_path,
    (select count(*) from sample_lines s where s.path = (a.value ->> '$')) as n_lines
from {{registry_entries}}, json_each(args) a
where a.type = 'VARCHAR' and (a.value ->> '$') like '%.jsonl'
