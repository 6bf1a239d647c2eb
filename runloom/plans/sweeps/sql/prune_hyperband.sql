with recursive reports as (
    select run_id, sweep_id, trial_no, report_no, sign * value as loss
    from {{trial_reports}}
),
-- The CRC-32 of each trial's name, taking the bits of every byte from the lowest.
tickets as (
    select
        run_id, sweep_id,
        xor(
            list_reduce(
                [get_bit(bits, (i // 8 * 8 + 7 - i % 8)::int)::bigint for i in range(length(bits))],
                lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384),
                4294967295
            ),
            4294967295
        ) % 49 as ticket
    from (
        select *, encode(sweep_id || '_' || trial_no)::bit as bits
        from reports
        where report_no = 0 and trial_no is not null
    )
),
contests as (
    select
        run_id, sweep_id,
        case when ticket < 27 then 0 when ticket < 39 then 1 when ticket < 45 then 2 else 3 end as bracket,
        0 as rung, 0::bigint as report_no, true as passed
    from tickets
    union all
    select
        c.run_id, c.sweep_id, bracket, rung + 1, r.report_no,
        row_number() over (
            partition by c.sweep_id, bracket order by loss, c.run_id
        ) <= greatest(1, count(*) over (partition by c.sweep_id, bracket) // 3)
    from contests c
    join reports r on r.run_id = c.run_id and r.report_no = [1, 3, 9, 27][bracket + rung + 1]
    where passed
)
select
    run_id, sweep_id, bracket,
    max(rung) filter (passed) as rungs_passed,
    max(report_no) filter (not passed) as pruned_at
from contests
group by all
