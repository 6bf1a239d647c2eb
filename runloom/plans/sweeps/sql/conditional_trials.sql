select sweep_id, dataset, param1::int as param1, batch_size::int as batch_size, randomize
from sweeps,
    generate_series(0, 10) p(param1),
    (
        from unnest(['small', 'large']) d(dataset),
            generate_series(16, 64) b(batch_size),
            unnest([true, false]) r(randomize)
        union all
        select 'medium', unnest(generate_series(64, 256)), null
    )
where sampler = 'brute_force'
