with counts as (
    select 'files' as stage, run_date, unaccounted from inputfile_status
    union all select stage, run_date, unaccounted from job_counts
)
select run_date, stage, coalesce(sum(unaccounted), 0)::bigint as unaccounted,
       count(*) filter (unaccounted > 0) as waiting_markets,
       case when waiting_markets = 0 then 'READY'
            when timestamp '2024-03-15 01:30:00' >= run_date + to_hours(allowed) then 'TIMED_OUT'
            else 'PENDING' end as state
from (select distinct run_date from bill_period_grid)
cross join (values ('files', 2), ('netfare', 1), ('jobs', 4)) stages (stage, allowed)
left join counts using (run_date, stage)
group by run_date, stage, allowed
