select
    sweep_id, trial_no, param, broken,
    choices[floor(u * len(choices))::int + 1] as text_value,
    case
        when choices is not null or broken then null
        when log and is_int then round(min * pow(max / min, u))
        when log then min * pow(max / min, u)
        when spacing is not null then min + spacing * floor(u * (floor((max - min) / spacing) + 1))
        else min + u * (max - min)
    end as number_value
from (
    select *, ('0x' || md5(concat_ws(':', 42, sweep_id, trial_no, param))[:8])::bigint / pow(2, 32) as u
    from (select *, unnest(range(run_cap)) as trial_no from {{named_parameters}})
)
