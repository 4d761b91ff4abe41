select job_seq, bsp_code, job_type,
       expected_starttime + to_hours(if(job_type = 'PROCESS_NET_FARE', 1, 4)) as deadline,
       min(changed_at) filter (status in ('COMPLETED', 'FAILED')) as ended_at
from opr_job join opr_status_change using (job_seq)
where changed_at is not null
group by 1, 2, 3, 4
having deadline < (select max(changed_at) from opr_status_change) and (ended_at is null or ended_at > deadline)
