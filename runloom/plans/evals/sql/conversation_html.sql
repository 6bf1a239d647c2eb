with turns as (
    select run_id, sample_id, unnest(turns) as turn, generate_subscripts(turns, 1) as place
    from (
        select
            *,
            list_append(
                [[m.role, m.content, 'None'] for m in messages],
                ['assistant', answer, coalesce(correct::varchar, 'None')]
            ) as turns
        from {{answered_samples}}
        where messages is not null
    )
),
escaped as (
    select
        *,
        [
            coalesce(t, '')
                .replace('&', '&amp;')
                .replace('<', '&lt;')
                .replace('>', '&gt;')
                .replace('"', '&quot;')
            for t in turn
        ] as parts
    from turns
)
select
    run_id, sample_id,
    string_agg(
        '<div class="message-bubble '
            || parts[1]
            || ' '
            || parts[3]
            || '"><div class="message-role">'
            || parts[1]
            || '</div><div class="message-content">'
            || parts[2]
            || '</div></div>',
        chr(10)
        order by place
    ) as html
from escaped
group by all
