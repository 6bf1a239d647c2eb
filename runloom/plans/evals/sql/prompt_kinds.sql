select
    path, line_no,
    case
        when json_type(value) = 'VARCHAR' then 'text'
        when json_type(value) is distinct from 'ARRAY' then 'invalid'
        when list_has_all(['BIGINT', 'UBIGINT'], json_type(value, '$[*]')) then 'tokens'
        when list_has_all(['VARCHAR'], json_type(value, '$[*]')) then 'strings'
        when messages is not null then 'messages'
        else 'invalid'
    end as kind,
    case
        when kind = 'text' then length(value ->> '$') when kind <> 'invalid' then json_array_length(value)
    end::int as n_items
from {{chat_samples}}
