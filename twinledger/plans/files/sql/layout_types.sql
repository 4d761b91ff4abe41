-- One row per record type, with the start and width of its fields by name.
select layout_name, format_name, record_key, any_value(content) as content,
       map(list(field_name order by place), list(start order by place)) as starts,
       map(list(field_name order by place), list(width order by place)) as widths,
       min(field_name) filter (element['airline'] in ('true', '1')) as airline_field,
       min(field_name) filter (element['docnum'] in ('true', '1')) as docnum_field,
       min(field_name) filter (element['csidate'] in ('true', '1')) as date_field
from layout_elements
group by all
