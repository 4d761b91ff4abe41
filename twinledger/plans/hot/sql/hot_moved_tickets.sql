with lone as (
    select * from hot_ticket_table
    where section_name <> ''
    qualify count(*) over (partition by file_name, agent_code, section_name) = 1
)
select section_name, o.file_name as old_file_name, o.agent_code as old_agent_code, n.file_name as new_file_name,
       n.agent_code as new_agent_code, trnc, if(o.file_name = n.file_name, 'agent', 'file') as moved,
       o.tdam - n.tdam as tdam_diff
from lone o join lone n using (section_name, trnc)
where o.side = 'old' and n.side = 'new'
