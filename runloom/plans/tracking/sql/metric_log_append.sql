with calls as (
    select
        run_id,
        row_number() over (partition by run_id order by line_no) - 1 as step,
        case
            when json_type(record -> 'final_report') = 'OBJECT' then record -> 'final_report'
            when json_type(record -> 'final_report') <> 'NULL'
                then json_object('final_report', record -> 'final_report')
            else record -> 'data'
        end as dictionary
    from {{log_lines}}
    where json_type(record -> 'final_report') <> 'NULL'
        or ((record ->> 'type') = 'metrics' and json_type(record -> 'data') <> 'NULL')
)
select
    run_id, step, e.key as metric, e.value::double as value,
    step = max(step) over (partition by run_id, e.key) as is_latest
from calls, json_each(dictionary) e
where json_type(dictionary) = 'OBJECT' and e.type in ('BIGINT', 'UBIGINT', 'DOUBLE')
