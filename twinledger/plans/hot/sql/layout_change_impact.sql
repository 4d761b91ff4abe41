select record_key, field_name,
       count(*) filter (layout_name = 'hot') as current_differences,
       count(*) filter (layout_name = 'hot' and comment = '') as current_unexplained,
       count(*) filter (layout_name = 'hot_next') as proposed_differences,
       count(*) filter (layout_name = 'hot_next' and comment = '') as proposed_unexplained,
       current_differences <> proposed_differences or current_unexplained <> proposed_unexplained as changed
from hot_field_diffs_by_layout
group by record_key, field_name
