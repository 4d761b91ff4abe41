select distinct bsp_code, create_date::date as run_date, coalesce(location, '') || distributed_name as path
from opr_report_log
where output_group = 'HOT' and status = 'COMPLETED' and file_size > 0
  and bsp_code is not null and create_date is not null
  and not contains(upper(distributed_name), '.TXT') and distributed_name <> 'MIAGTXNASD'
