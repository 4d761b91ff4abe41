select file_name, side, line_no, family, record_key,
       list(substr(record, start, width) order by place) as field_values
from csi_family_records join layout_elements using (record_key)
where layout_name = 'csi' and format_name = family
group by all
