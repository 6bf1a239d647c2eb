with rendered as (
    select
        path, line_no,
        [
            case
                m.role
                when 'system' then concat(e'[INST] <<SYS>>\n', m.content, e'\n<</SYS>>\n\n')
                when 'user' then concat(m.content, ' [/INST] ')
                when 'assistant' then concat(m.content, ' </s><s>[INST] ')
            end
            for m in messages
        ] as turns
    from {{chat_samples}}
    where messages is not null
)
select
    path, line_no,
    coalesce(array_to_string([rtrim(t, e' \t\r\n') || e'\n' for t in turns], ''), '') as prompt,
    (len(turns) - list_count(turns))::int as n_skipped
from rendered
