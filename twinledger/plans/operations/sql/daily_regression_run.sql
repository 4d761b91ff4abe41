with blocked as (
    select run_date, arg_min(stage, list_position(['files', 'netfare', 'jobs'], stage)) as blocked_by
    from readiness_gate
    where state <> 'READY'
    group by all
), reported as (
    select 'balance' as kind, bsp_code, process_date as run_date, 1 as n from reported_pairs
    union all select 'billing', bsp_code, run_date, difference_rows from billing_run
    union all select 'csi', bsp_code, run_date, 1 from csi_diff_report
    union all select 'hot', bsp_code, run_date, 1 from hot_diff_report
)
select bsp_code, run_date, blocked_by,
       if(blocked_by is null, count(*) filter (kind = 'balance'), null) as balance_rows,
       if(blocked_by is null, sum(n) filter (kind = 'billing'), null)::bigint as billing_rows,
       if(blocked_by is null, count(*) filter (kind = 'csi'), null) as csi_rows,
       if(blocked_by is null, count(*) filter (kind = 'hot'), null) as hot_rows
from bill_period_grid
left join blocked using (run_date)
left join reported using (bsp_code, run_date)
group by bsp_code, run_date, blocked_by
