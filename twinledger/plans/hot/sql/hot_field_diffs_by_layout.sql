select layout_name, steps.file_name, old_line_no, field_name, new_line_no, agent_code, section_name, steps.record_key,
       substr(o.record, start, width) as old_value, substr(n.record, start, width) as new_value,
       case when field_name = 'CARF' and contains(new_value, trim(old_value, ' ')) then 'D_HOT_69'
            when element['oldvalue'] <> old_value or element['newvalue'] <> new_value then ''
            else coalesce(element['comment'], '') end as comment
from hot_scan_steps steps
join layout_elements using (layout_name, record_key)
join hot_stripped_records o on o.file_name = steps.file_name and o.side = 'old' and o.line_no = old_line_no
join hot_stripped_records n on n.file_name = steps.file_name and n.side = 'new' and n.line_no = new_line_no
where element['output'] is distinct from 'N' and old_value <> new_value
