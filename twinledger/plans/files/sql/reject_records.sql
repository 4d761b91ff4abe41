select 'HOT' as output_group, file_name, side, line_no, record_key,
       if(length(record) <= 17, 'short', 'unknown_key') as reason, record
from hot_sectioned_records anti join hot_usable_records using (file_name, side, line_no)
union all
select 'CSI', file_name, side, line_no, record_key, if(length(record) <= 3, 'short', 'unknown_key'), record
from csi_family_records anti join csi_usable_records using (file_name, side, line_no)
