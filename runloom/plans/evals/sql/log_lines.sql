-- The distinct log lines; record is null unless the line is a JSON object.
select run_id, line_no, case when json_type(value) = 'OBJECT' then value end as record
from (select distinct run_id, line_no, case when json_valid(line) then line end as value from eval_log)
