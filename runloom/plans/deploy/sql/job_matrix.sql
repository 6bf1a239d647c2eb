select
    registry_path, job_dir, f.path as config_path,
    'example/job_' || job || ':main' as image,
    'job-' || translate(image, '/:', '__') || ':latest' as job_artifact,
    f.body ->> 'run_name' as run_name
from {{registered_jobs}} j
join config_files f
    on f.kind = 'job_config'
        and regexp_replace(f.path, '[^/]*$', '') = j.repo || '/jobs/' || job_dir || '/configs/'
where f.path like '%.yml' and job <> 'sql_query' and not starts_with(job, 'gpu_')
