select
    image_id, position,
    case when position < 67 * n // 100 then 'train' else 'validation' end as subset,
    case
        when position < 67 * least(n, 1200) // 100 then 'train'
        when position < 1200 then 'validation'
        else 'unused'
    end as quick_subset
from (
    select image_id, row_number() over (order by image_id) - 1 as position, count(*) over () as n
    from images
    where split = 'train'
)
