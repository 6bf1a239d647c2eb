select
    run_id, path, plan.version, request.config ->> 'bucket' as bucket,
    concat(remote_path, case when remote_path <> '' and not ends_with(remote_path, '/') then '/' end, path) as object_key,
    size_bytes, digest
from {{repository_deploy_plan}} plan
join {{resolved_artifacts}} request using (run_id)
join (select distinct * from artifact_files) file on file.artifact = request.artifact and file.version = plan.version
