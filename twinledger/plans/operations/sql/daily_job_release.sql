select * replace (if(job_status = 'SCHEDULED', '1', quartz_reseted) as quartz_reseted,
                  if(wave is null, expected_starttime, expected_starttime::date::timestamp) as expected_starttime)
from (select *, case when job_status is distinct from 'SCHEDULED' or bsp_code is null or expected_starttime is null
                     then null
                     when job_type = 'PROCESS_NET_FARE' then 'netfare'
                     when job_type is not null and frequency_type <> 'AD_HOC' then 'jobs' end as wave
      from opr_job)
