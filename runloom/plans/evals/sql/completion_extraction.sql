select
    path, line_no,
    case
        when json_type(reply) is distinct from 'OBJECT' then 'invalid'
        when (reply ->> 'object') in ('chat', 'text') then reply ->> 'object'
        else 'other'
    end as kind,
    case
        kind
        when 'chat'
            then [
                c ->> '$.message.content'
                for c in json_extract(reply, '$.choices[*]')
                if json_exists(c, '$.message')
            ]
        when 'text' then [c ->> 'text' for c in json_extract(reply, '$.choices[*]') if json_exists(c, '$.text')]
        else []
    end as completions,
    (reply ->> '$.usage.total_tokens')::bigint as total_tokens
from (
    select *, case when json_valid(response) then response end as reply
    from sample_lines
    where response is not null
)
