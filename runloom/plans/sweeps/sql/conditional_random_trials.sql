with trials as (
    select sweep_id, coalesce(seed, 1000000) as seed, unnest(range(run_cap)) as trial_no
    from sweeps
    left join sweep_settings using (sweep_id)
),
parameters as (
    select unnest(['dataset', 'param1', 'batch_size', 'randomize', 'layers']) as param, 0 as layer
    union all
    select 'width_' || range, range from range(1, 7)
),
draws as (
    select *, ('0x' || md5(concat_ws(':', seed, sweep_id, trial_no, param))[:8])::bigint / 2 ** 32 as u
    from trials, parameters
),
branches as (
    select
        *,
        ['small', 'medium', 'large'][1 + floor(3 * max(u) filter (param = 'dataset') over trial)::int] as dataset,
        1 + floor(6 * max(u) filter (param = 'layers') over trial)::int as layers
    from draws
    window trial as (partition by sweep_id, trial_no)
)
select
    sweep_id, trial_no, param,
    case
        when param = 'dataset' then dataset
        when param = 'param1' then floor(11 * u)::int::varchar
        when param = 'batch_size' and dataset = 'medium' then (64 + floor(193 * u)::int)::varchar
        when param = 'batch_size' then (16 + floor(49 * u)::int)::varchar
        when param = 'randomize' and dataset <> 'medium' then (u < 0.5)::varchar
        when param = 'layers' and dataset = 'large' then layers::varchar
        when layer between 1 and layers and dataset = 'large' then (16 + floor(1009 * u)::int)::varchar
    end as value
from branches
where value is not null
