with latest as (
    select inputfile_log_seq, status
    from opr_status_change
    where status is not null
    qualify row_number() over (partition by inputfile_log_seq order by changed_at desc nulls last, change_seq desc) = 1
)
select coalesce(bsp_code, 'ACLI') as bsp_code, start_datetime::date as run_date, count(*) as total,
       count(*) filter (status = 'COMPLETE') as completed, count(*) filter (status = 'REJECTED') as rejected,
       count(*) filter (status = 'FAILED') as failed, count(*) filter (status = 'UNLOADED') as unloaded,
       total - completed - rejected - failed - unloaded as unaccounted
from opr_inputfile_log join latest using (inputfile_log_seq)
where side = 'new' and start_datetime is not null
group by 1, 2
