select
    run_id, parent_run_id,
    case
        when parent_run_id is null then 'malformed'
        when parent_run_id in (select run_id from runs) then 'known'
        else 'unknown'
    end as status
from (
    select run_id, nullif(string_split(try(decode(from_base64(parent_ref))), ':')[3], '') as parent_run_id
    from runs
    where parent_ref is not null
)
