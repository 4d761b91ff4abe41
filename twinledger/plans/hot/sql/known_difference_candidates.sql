select record_key, field_name,
       (row_number() over (partition by record_key, field_name order by count(*) desc, old_value, new_value))::int
           as place,
       old_value, new_value, count(*) as differences, count(distinct file_name) as files,
       count(*) / sum(count(*)) over (partition by record_key, field_name) as share
from hot_field_diffs
where comment = ''
group by record_key, field_name, old_value, new_value
qualify place <= 5
