select 'v1' as request, path, 1 as version, count(*) as n_lines, count(ideal) as n_answered
from sample_lines
group by path
union all
select 'latest', path, 2, count(*), count(*)
from sample_lines
where ideal is not null
group by path
