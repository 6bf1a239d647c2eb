with timings as (
    select run_id, split_part(metric, '_', 1) as variant, value
    from (select distinct * from metric_history)
    join runs using (run_id)
    where job = 'optimize'
        and isfinite(value)
        and metric in ('before_opt_inference_time_ms', 'after_opt_inference_time_ms')
    qualify row_number() over (
        partition by run_id, metric order by step
    ) > coalesce((config ->> 'warmup_rounds')::bigint, 0)
),
summary as (
    select
        run_id, variant, count(*) as n_rounds, avg(value) as mean_ms,
        quantile_cont(value, 0.5) as p50_ms,
        quantile_cont(value, 0.95) as p95_ms,
        quantile_cont(value, 0.99) as p99_ms
    from timings
    group by all
)
select
    *,
    (select mean_ms from summary b where b.run_id = s.run_id and variant = 'before') / (
        select nullif(mean_ms, 0)
        from summary a
        where a.run_id = s.run_id and variant = 'after'
    ) as speedup
from summary s
