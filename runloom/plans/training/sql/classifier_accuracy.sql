select
    run_id, epoch,
    count(*) filter (usable) as n_usable,
    count(*) filter (not usable) as n_skipped,
    count(*) filter (usable and predicted = label) as n_correct,
    n_correct / nullif(n_usable, 0) as accuracy
from {{predictions}}
group by run_id, epoch
