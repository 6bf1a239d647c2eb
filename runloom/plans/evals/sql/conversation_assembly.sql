select
    conv_id,
    count(*)::int as n_messages,
    list({role: role, content: text} order by turn, role nulls first, text nulls first) as messages
from (select distinct * from conversations where turn is not null)
group by conv_id
