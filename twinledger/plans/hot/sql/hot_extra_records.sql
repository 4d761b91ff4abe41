select steps.file_name, steps.agent_code, steps.section_name, step,
       if(status like '%leftover', '', steps.record_key) as record_key,
       case status when 'old_extra' then record when 'old_leftover' then 'Y' else 'N' end as old_value,
       case status when 'new_extra' then record when 'new_leftover' then 'Y' else 'N' end as new_value,
       case when status = 'old_extra' then if(steps.record_key in ('BAR64', 'BAR65'), 'D_HOT_3', '')
            when cancelled or (status = 'new_extra' and content['checkcanx'] in ('true', '1') and old_head_cancelled)
            then coalesce(content['comment'], '')
            else '' end as comment
from hot_scan_steps steps
join hot_usable_records records
  on records.file_name = steps.file_name and side = status[1:3] and line_no = coalesce(old_line_no, new_line_no)
where steps.layout_name = 'hot'
