select output_group, file_name,
       if(bool_or(side = 'old'), 'Y', 'N') as old_value, if(bool_or(side = 'new'), 'Y', 'N') as new_value
from (select 'HOT' as output_group, file_name, side from hot_lines
      union select 'CSI', file_name, side from csi_file_identity where family <> 'other')
group by all
having count(*) = 1
