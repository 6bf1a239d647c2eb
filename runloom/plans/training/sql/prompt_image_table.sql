select run_id, i::int as position, config ->> 'model_id' as model_id, prompts[i + 1] as prompt, media[i + 1] as image
from (
    select *, unnest(range(least(coalesce(len(prompts), 0), coalesce(len(media), 0)))) as i
    from (select *, config ->> '$.prompts[*]' as prompts from runs where job = 'image_prompts')
)
where (config ->> 'fp_bits') in ('16', '32') and (config ->> 'scheduler') in ('pndm', 'dpms', 'ddim')
