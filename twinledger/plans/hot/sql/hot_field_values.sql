-- The fields that tickets and control totals are made of, with those that are amounts read as such.
select file_name, side, line_no, first_line_no, record_key || '.' || field_name as field,
       substr(record, start, width) as text,
       if(regexp_full_match(text, '-?[0-9]+'), text, '0')::decimal(30, 0) * 0.01 as amount
from hot_usable_records join layout_elements using (layout_name, record_key)
where record_key in ('BKS24', 'BKS30', 'BKS39', 'BKS45', 'BKS46', 'BKP84', 'BOT94') and width <= 15
