select file_name, side, first_line_no, agent_code, section_name, max(line_no) as last_line_no, count(*) as records,
       first_line_no = max(first_line_no) over (partition by file_name, side, agent_code, section_name) as kept
from hot_sectioned_records
group by file_name, side, first_line_no, agent_code, section_name
