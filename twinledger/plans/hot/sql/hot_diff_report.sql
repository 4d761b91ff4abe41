select bsp_code, run_date, findings.*
from listed_files join hot_file_findings findings using (file_name)
where output_group = 'HOT' and in_old and in_new
union all
select bsp_code, run_date, file_name, '', '', '', '', '', if(in_old, 'Y', 'N'), if(in_new, 'Y', 'N'), ''
from listed_files
where output_group = 'HOT' and in_old <> in_new
