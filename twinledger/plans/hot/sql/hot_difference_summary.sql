with pairs as (
    select record_key, count(*) as n from hot_align_sequential where status = 'pair' group by all
)
select record_key, field_name, coalesce(any_value(n), 0) as pairs, count(file_name) as differences,
       count(*) filter (comment = '') as unexplained, count(distinct file_name) as files,
       count(file_name) / any_value(n) as difference_rate
from layout_elements
left join pairs using (record_key)
left join hot_field_diffs using (record_key, field_name)
where layout_name = 'hot' and element['output'] is distinct from 'N'
group by all
