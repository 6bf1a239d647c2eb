select
    eval, model, count(*) as n_samples,
    avg(verdict::int) as accuracy,
    coalesce(sum(s.tokens), 0)::bigint as tokens,
    coalesce(sum(s.tokens), 0) * rate / 1000 as cost,
    rank() over (partition by eval order by avg(verdict::int) desc) as model_rank
from {{answered_samples}} s
join {{run_settings}} using (run_id)
where verdict is not null and eval is not null and model is not null
group by eval, model, rate
