with answered as (
    select
        *,
        regexp_extract_all(
            coalesce([m.content for m in messages if m.role = 'user'][-1], ''), '[^ \t\n\r]+'
        )[:16] as answer
    from {{chat_samples}}
    where len(messages) > 0
)
select
    path, line_no,
    coalesce(array_to_string(answer, ' '), '') as completion,
    (
        list_sum(
            [len(regexp_extract_all(coalesce(m.content, ''), '[^ \t\n\r]+')) for m in messages]
        ) + len(answer)
    )::bigint as total_tokens
from answered
