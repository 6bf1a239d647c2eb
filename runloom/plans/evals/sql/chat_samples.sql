-- The sample lines; messages is null unless the input is a JSON list of objects.
select
    *,
    case
        when json_type(value) = 'ARRAY' and list_has_all(['OBJECT'], json_type(value, '$[*]'))
            then from_json(value, '[{"role": "varchar", "content": "varchar"}]')
    end as messages,
    messages[
        coalesce(list_position([m.role is distinct from 'system' for m in messages], true), len(messages)):
    ] as after_system
from (select *, case when json_valid(input) then input end as value from sample_lines)
