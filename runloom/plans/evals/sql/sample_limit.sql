with files as (
    select eval_name as eval, arg_min_null(args ->> 'samples_jsonl', registry_path) as path
    from {{registry_entries}}
    where eval_id is not null
    group by all
)
select run_id, line_no, path, row_number() over (partition by run_id order by line_no) as position
from {{run_settings}}
join files using (eval)
join sample_lines using (path)
where job = 'llm_eval'
qualify coalesce(max_samples, 0) <= 0 or position <= max_samples
