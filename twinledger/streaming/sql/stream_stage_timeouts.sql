with items as (
    select coalesce(bsp_code, 'ACLI') as bsp_code, start_datetime::date as run_date, 'files' as stage,
           false as is_job, inputfile_log_seq as number, start_datetime as starts
    from opr_inputfile_log where side = 'new' and start_datetime is not null
    union all select bsp_code, run_date, stage, true, job_seq, expected_starttime from watched_jobs),
changes as (
    select false as is_job, inputfile_log_seq as number,
           status in ('COMPLETE', 'REJECTED', 'FAILED', 'UNLOADED') as finished, *
    from opr_status_change where status is not null
    union all
    select true, job_seq, status in ('COMPLETED', 'FAILED'), * from opr_status_change where status is not null),
waits as (
    select bsp_code, run_date, stage, count(*) as total, max(starts) as begins,
           max(starts) + to_hours(case stage when 'files' then 2 when 'netfare' then 1 else 4 end) as deadline
    from items group by bsp_code, run_date, stage),
moments as (
    select *, unnest([begins, deadline]) as moment from waits
    union select waits.*, received_at
    from waits join items using (bsp_code, run_date, stage) join changes using (is_job, number)
    where received_at between begins and deadline),
standings as (
    select m.*, first(c.finished order by c.changed_at desc nulls last, c.change_seq desc) as finished
    from moments m join items i using (bsp_code, run_date, stage)
    left join changes c on (c.is_job = i.is_job and c.number = i.number and c.received_at <= m.moment)
    group by m.bsp_code, m.run_date, m.stage, total, begins, deadline, moment, i.number),
counts as (
    select * exclude (finished), count(*) filter (finished is not true) as unfinished from standings group by all)
select bsp_code, run_date, stage, total, deadline, if(moment < deadline, 'READY', 'TIMED_OUT') as state,
       moment as decided_at, unfinished
from counts where unfinished = 0 or moment = deadline
qualify moment = min(moment) over (partition by bsp_code, run_date, stage)
