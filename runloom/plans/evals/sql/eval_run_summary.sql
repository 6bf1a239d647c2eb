with reports as (
    select run_id, arg_min(record -> 'final_report', line_no) as report
    from {{log_lines}}
    where json_type(record -> 'final_report') <> 'NULL'
    group by run_id
),
totals as (select run_id, count(*) as n, sum(tokens) as tokens from {{eval_sample_table}} group by run_id)
select
    run_id, eval_name, model,
    case
        when json_type(report) = 'OBJECT' then list_sort(json_keys(report))
        when report is not null then ['final_report']
    end as report_keys,
    coalesce(n, 0) as n_rows,
    coalesce(tokens, 0)::bigint as tokens_generated,
    tokens_generated * coalesce(rate, 0) / 1000 as total_completion_cost
from {{first_specs}}
left join reports using (run_id)
left join totals using (run_id)
left join {{run_settings}} using (run_id)
