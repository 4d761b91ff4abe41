select job_seq, status, change_seq, changed_at
from opr_status_change
where job_seq is not null and status is not null
qualify row_number() over (partition by job_seq order by changed_at desc nulls last, change_seq desc) = 1
