select sections.file_name, sections.agent_code, sections.section_name,
       if(sections.side = 'old', 'Y', 'N') as old_value, if(sections.side = 'new', 'Y', 'N') as new_value,
       coalesce(arg_min(coalesce(content['comment'], ''), line_no) filter (cancelled), '') as comment
from hot_kept_sections sections
left join hot_usable_records using (file_name, side, first_line_no)
where not has_match
  and sections.file_name in (select file_name from hot_lines group by all having count(distinct side) = 2)
group by all
