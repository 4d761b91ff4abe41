select * exclude (layout_name, old_head_cancelled) from hot_scan_steps where layout_name = 'hot'
