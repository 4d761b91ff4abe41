select * exclude (layout_name) from hot_field_diffs_by_layout where layout_name = 'hot'
