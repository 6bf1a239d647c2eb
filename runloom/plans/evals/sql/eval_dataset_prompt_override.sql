with requests as (
    select distinct run_id, prompt, a.value ->> '$' as path
    from {{resolved_evals}}, json_each(args) a
    where prompt is not null and eval_name not like '%-meta' and (a.value ->> '$') like '%.jsonl'
)
select
    run_id, path, line_no,
    s.messages is not null as ok,
    case when ok then list_prepend({role: 'system', content: prompt}, after_system) end as messages
from requests
join {{chat_samples}} s using (path)
