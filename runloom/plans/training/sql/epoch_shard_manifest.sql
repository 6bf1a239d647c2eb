with shuffles as (
    select
        epoch, list(image_id order by md5(concat_ws(':', 42, epoch, image_id)), image_id) as ids, count(*) as n
    from images, unnest([0, 1]) e(epoch)
    where split = 'train'
    group by epoch
)
select
    epoch, position,
    ids[position % n + 1] as image_id,
    (position % 7)::int as worker,
    position // 224 as batch,
    position >= n as is_padding
from (select *, unnest(range(7 * ((n + 6) // 7))) as position from shuffles)
