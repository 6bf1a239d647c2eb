select *, row_number() over so_far - 1 as report_no, sign * min(sign * value) over so_far as best_value
from {{objective_values}}
where isfinite(value)
window so_far as (partition by run_id order by step)
