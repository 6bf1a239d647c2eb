with lines as (
    select
        *,
        case
            when record is null then 'corrupt'
            when json_type(record -> 'spec') <> 'NULL' then 'spec'
            when json_type(record -> 'final_report') <> 'NULL' then 'final_report'
            when (record ->> 'type') is null or (record ->> 'sample_id') is null or (record ->> 'data') is null
                then 'incomplete'
            else 'event'
        end as kind
    from {{log_lines}}
)
select
    run_id, line_no, kind,
    kind = 'event'
        or (
            kind in ('spec', 'final_report') and line_no = min(line_no) over (partition by run_id, kind)
        ) as kept,
    case when kind = 'event' then record ->> 'type' end as event_type,
    case when kind = 'event' then record ->> 'sample_id' end as sample_id
from lines
