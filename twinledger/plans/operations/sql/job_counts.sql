select stage, bsp_code, run_date, count(*) as total, count(*) filter (job_status = 'COMPLETED') as completed,
       count(*) filter (job_status = 'FAILED') as failed, total - completed - failed as unaccounted
from watched_jobs
group by stage, bsp_code, run_date
