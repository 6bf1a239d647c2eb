select
    eval,
    case when coalesce(eval, '') not like '%-meta' then prompt end as override_prompt,
    registry_version,
    count(distinct run_id) as n_runs,
    count(*) as n_scores,
    avg((data ->> 'score')::double) as mean_score
from {{log_events}}
join {{run_settings}} using (run_id)
where type = 'metrics' and (data ->> 'score') is not null
group by all
