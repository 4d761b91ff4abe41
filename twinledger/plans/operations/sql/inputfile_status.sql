select coalesce(bsp_code, 'ACLI') as bsp_code, start_datetime::date as run_date, count(*) as total,
       count(*) filter (file_status = 'COMPLETE') as completed, count(*) filter (file_status = 'REJECTED') as rejected,
       count(*) filter (file_status = 'FAILED') as failed, count(*) filter (file_status = 'UNLOADED') as unloaded,
       total - completed - rejected - failed - unloaded as unaccounted
from opr_inputfile_log
where side = 'new' and start_datetime is not null
group by 1, 2
