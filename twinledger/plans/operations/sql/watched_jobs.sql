select *, expected_starttime::date as run_date, if(job_type = 'PROCESS_NET_FARE', 'netfare', 'jobs') as stage
from opr_job
where bsp_code is not null and expected_starttime is not null and job_type is not null
  and (job_type = 'PROCESS_NET_FARE' or (job_name <> 'GL-ASBSCONT' and frequency_type <> 'AD_HOC'))
