select steps.file_name, old_line_no, field_name, new_line_no, section_path, steps.record_key as record_name,
       coalesce(':' || document, '') as document_number,
       ':' || substr(o.record, start, width) as old_value, ':' || substr(n.record, start, width) as new_value,
       coalesce(element['comment'], '') as error_type, coalesce(element['commentdesc'], '') as error_description
from csi_align_records steps
join layout_elements using (record_key)
join csi_family_records o on o.file_name = steps.file_name and o.side = 'old' and o.line_no = old_line_no
join csi_family_records n on n.file_name = steps.file_name and n.side = 'new' and n.line_no = new_line_no
where layout_name = 'csi' and format_name = o.family and element['output'] is distinct from 'N'
  and old_value <> new_value
