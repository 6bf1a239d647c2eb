-- The events; place numbers a sample's events of one type.
select
    run_id, line_no, sample_id, type, data,
    row_number() over (partition by run_id, sample_id, type order by line_no) as place
from (
    select *, record ->> 'sample_id' as sample_id, record ->> 'type' as type, record -> 'data' as data
    from {{log_lines}}
)
where sample_id is not null and type is not null and json_type(data) <> 'NULL'
