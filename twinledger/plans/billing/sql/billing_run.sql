with reports as (
    select 'air_statistics_diff' as report, bsp_code, bill_period, presence from air_statistics_diff
    union all select 'settle_summary_diff', bsp_code, bill_period, presence from settle_summary_diff
    union all select 'agent_summary_diff', bsp_code, bill_period, presence from agent_summary_diff
    union all select 'airline_summary_diff', bsp_code, bill_period, presence from airline_summary_diff
    union all select 'remit_summary_diff', bsp_code, bill_period, presence from remit_summary_diff
    union all select 'settle_detail_diff', bsp_code, bill_period, presence from settle_detail_diff
), due as (
    select *, unnest(['air_statistics_diff', 'settle_summary_diff', 'agent_summary_diff', 'airline_summary_diff',
                      'remit_summary_diff', 'settle_detail_diff']) as report
    from bill_period_grid
    where bill_period is not null
)
select bsp_code, run_date, report, bill_period, count(presence) as difference_rows,
       count(*) filter (presence <> 'both') as one_sided_rows
from due left join reports using (report, bsp_code, bill_period)
group by all
