from (
    select
        run_id, sweep_id,
        row_number() over (partition by run_id order by step) - 1 as report_no,
        step,
        case
            when isnan(value) then 'nan' when value < 0.3 then 'below' when value > 2 then 'above'
        end as reason
    from {{objective_values}}
)
where report_no >= 3 and reason is not null
qualify row_number() over (partition by run_id order by report_no) = 1
