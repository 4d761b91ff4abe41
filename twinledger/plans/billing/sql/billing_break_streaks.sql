with periods as (
    select *, lag(bill_period) over (partition by bsp_code order by bill_period) as period_before
    from (select distinct bsp_code, bill_period from ref_setup
          where source_table = 'billperiod' and bill_period is not null)
), breaks as (
    select bsp_code, trim(agent_code, ' ') as agent_code, curr_code, bill_period, period_before,
           sum(if(side = 'old', billed_amount, -billed_amount)) as diff
    from sta_billing join periods using (bsp_code, bill_period)
    where source_table = 'remit_summary' and agent_code is not null and curr_code is not null
    group by all
    having diff <> 0
), started as (
    select *, if(lag(bill_period) over account = period_before, null, bill_period) as start
    from breaks
    window account as (partition by bsp_code, agent_code, curr_code order by bill_period)
)
select bsp_code, agent_code, curr_code, first_period, max(bill_period) as last_period, count(*) as periods,
       sum(diff) as net_diff, sum(diff) = 0 as timing_only
from (select *, max(start) over (partition by bsp_code, agent_code, curr_code order by bill_period) as first_period
      from started)
group by all
