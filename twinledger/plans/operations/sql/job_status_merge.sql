select job_seq, bsp_code, coalesce(status, jobs.job_status) as job_status, change_seq, changed_at,
       case when jobs.job_seq is null then 'inserted'
            when status is not null and status is distinct from jobs.job_status then 'updated'
            else 'unchanged' end as action
from opr_job jobs full join latest_job_changes using (job_seq)
