with calls as (
    select
        *,
        case
            when prompt is not null and eval not like '%-meta'
                then list_prepend({role: 'system', content: prompt}, after_system)
            else messages
        end as sent
    from {{sample_limit}}
    join {{chat_samples}} using (path, line_no)
    join {{run_settings}} using (run_id)
    where len(messages) > 0
)
select
    run_id, model, count(*) as n_samples,
    avg((ideal is not distinct from 'A')::int) as accuracy,
    sum(1 + coalesce(list_sum([length(m.content) for m in sent]), 0))::bigint as tokens_generated,
    tokens_generated * rate / 1000 as total_completion_cost
from calls
group by run_id, model, rate
