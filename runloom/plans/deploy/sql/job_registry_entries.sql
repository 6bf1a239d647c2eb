select
    registry_path, job_dir, len(keys)::int as depth, value ->> 'name' as name, value ->> 'desc' as description
from {{registered_jobs}}
