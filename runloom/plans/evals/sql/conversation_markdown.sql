select
    conv_id,
    array_to_string(
        [concat('# ', m.role, chr(10), m.content, chr(10), chr(10)) for m in messages], ''
    ) as markdown
from {{conversation_assembly}}
