select file_name, side, line_no, record_key, list(substr(record, start, width) order by place) as field_values
from hot_stripped_records join layout_elements using (record_key)
where layout_name = 'hot'
group by all
