with filled as (
    select
        * replace (coalesce(pruner, 'median') as pruner, coalesce(sampler, 'tpe') as sampler),
        case when metric is not null then 1 else coalesce(len(objectives), 0) end::int as n_objectives,
        [p for p in parameters if coalesce(len(p.values), 0) = 0 and p.value is null] as ranges
    from sweeps
)
select
    sweep_id, n_objectives, pruner, sampler,
    list_sort(
        list_distinct(
            [
                case when n_objectives = 0 then 'no_metric' end,
                case
                    when metric is null
                        and len(
                            [o for o in objectives if coalesce(o.name, '') = '' or coalesce(o.goal, '') = '']
                        ) > 0
                        then 'bad_objective'
                end,
                case
                    when pruner not in (
                        'none', 'median', 'hyperband', 'patient', 'percentile', 'halving', 'threshold'
                    )
                        then 'bad_pruner'
                end,
                case
                    when sampler not in (
                        'brute_force', 'cma_es', 'grid', 'intersection', 'motpe', 'nsga2', 'partial_fixed',
                        'random', 'tpe', 'qmc'
                    )
                        then 'bad_sampler'
                end,
                case when coalesce(len(parameters), 0) = 0 then 'no_parameters' end,
                case when len([r for r in ranges if r.min is null]) > 0 then 'unknown_parameter' end,
                case
                    when len([r for r in ranges if r.min is not null and r.max is null]) > 0 then 'missing_max'
                end,
                case
                    when len([r for r in ranges if r.min > r.max or (r.log and r.min <= 0)]) > 0
                        then 'bad_range'
                end
            ]
        )
    ) as problems,
    problems = [] as valid
from filled
