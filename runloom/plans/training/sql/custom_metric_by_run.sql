with examples as (
    select *, [s::double - list_max(scores)::double for s in scores] as shifted
    from {{predictions}}
    where usable and list_bool_and([isfinite(s) for s in scores])
),
classes as (
    select
        run_id, epoch,
        2 * count(*) filter (label = predicted) / (count(*) + count(*) filter (label = predicted)) as f1
    from (select *, unnest(list_distinct([label, predicted])) as class from examples)
    group by run_id, epoch, class
)
select run_id, epoch, n_examples, macro_f1, log_loss
from (
    select
        run_id, epoch, count(*) as n_examples,
        avg(ln(list_sum([exp(s) for s in shifted])) - shifted[label + 1]) as log_loss
    from examples
    group by all
)
join (select run_id, epoch, avg(f1) as macro_f1 from classes group by all) using (run_id, epoch)
