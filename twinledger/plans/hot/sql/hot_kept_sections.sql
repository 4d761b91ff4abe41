select *, count(*) over (partition by file_name, agent_code, section_name) = 2 as has_match
from hot_section_index
where kept
