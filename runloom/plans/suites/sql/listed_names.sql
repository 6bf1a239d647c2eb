select path, unnest(from_json(body, '["varchar"]')) as name
from config_files
where kind = 'name_list'
