select run_id, arg_min_null(record ->> '$.spec.eval_name', line_no) as eval_name
from {{log_lines}}
where json_type(record -> 'spec') <> 'NULL'
group by run_id
