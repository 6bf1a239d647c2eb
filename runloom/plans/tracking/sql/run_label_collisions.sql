select run_id, label, count(distinct name) over (partition by label) as n_names, n_names > 1 as collides
from (
    select
        *,
        replace(name, '_', '-')
            .lower()
            .regexp_replace('[^a-z0-9-]', '', 'g')
            .regexp_replace('-+', '-', 'g')
            .substr(1, 63)
            .regexp_replace('^-|-$', '', 'g') as label
    from runs
    where name is not null
)
