select r.*, e.eval_name, e.args, e.eval_name = r.eval as is_exact
from {{run_settings}} r
left join (from {{registry_entries}} where not regexp_matches(eval_name, '[\pL\pN_][.-]v[0-9]$')) e
    on r.eval = e.eval_name or r.eval = parse_filename(e.registry_path, true)
where r.job = 'llm_eval'
qualify row_number() over (partition by run_id order by is_exact desc, registry_path, place) = 1
