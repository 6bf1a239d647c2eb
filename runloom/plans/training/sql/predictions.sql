-- The distinct examples; predicted is null unless all their scores can be compared.
select
    *,
    case
        when len([s for s in scores if not isnan(s)]) = len(scores)
            then list_position(scores, list_max(scores)) - 1
    end as predicted,
    coalesce(predicted is not null and label between 0 and len(scores) - 1, false) as usable
from (select distinct * from class_scores)
