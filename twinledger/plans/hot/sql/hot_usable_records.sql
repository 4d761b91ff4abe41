select * from hot_typed_records where layout_name = 'hot'
