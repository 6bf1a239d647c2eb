select
    image_id, split,
    (row_number() over (partition by split order by md5('42:' || image_id), image_id))::int as position,
    label
from images
qualify position <= case split when 'train' then 4000 when 'test' then 1000 end
