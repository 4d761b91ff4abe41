select bsp_code, run_date, stage, count(*) as total,
       count(*) filter (coalesce(status, job_status, '') not in ('COMPLETED', 'FAILED')) as unfinished,
       unfinished = 0 as ready, if(ready, max(changed_at), null) as ready_at
from watched_jobs left join latest_job_changes using (job_seq)
group by bsp_code, run_date, stage
