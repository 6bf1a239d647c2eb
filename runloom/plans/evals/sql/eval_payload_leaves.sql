select
    run_id, line_no, field,
    case
        json_type(value)
        when 'VARCHAR' then 'string'
        when 'BOOLEAN' then 'boolean'
        when 'NULL' then 'null'
        when 'ARRAY' then 'array'
        else 'number'
    end as kind,
    case when kind in ('string', 'boolean') then value ->> '$' end as text_value,
    case when kind = 'number' then value::double end as number_value,
    case when kind = 'array' then json_array_length(value)::int end as n_elements
from {{payload_nodes}}
qualify row_number() over (partition by run_id, line_no, field order by places desc) = 1
