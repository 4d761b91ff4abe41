select steps.file_name, side, line_no, steps.section_path, coalesce(content['comment'], '') as error_type,
       coalesce(content['commentdesc'], '') as error_description,
       if(status like '%extra', record[1:11], record) as record_name,
       if(status like '%extra', '', if(side = 'old', 'Y', 'N')) as old_value,
       if(status like '%extra', '', if(side = 'new', 'Y', 'N')) as new_value
from csi_align_records steps
join csi_usable_records records
  on records.file_name = steps.file_name and side = status[1:3] and line_no = coalesce(old_line_no, new_line_no)
