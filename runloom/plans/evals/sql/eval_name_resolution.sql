select
    run_id, eval as requested,
    case is_exact when true then 'exact' when false then 'alias' else 'rejected' end as status,
    eval_name as resolved,
    eval_name like '%-meta' as is_meta
from {{resolved_evals}}
