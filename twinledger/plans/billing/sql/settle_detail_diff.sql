with totals as (
    select side, bsp_code, bill_period, air_code, if(side = 'old', trim(air_code, ' '), air_code) as airline,
           agent_code, curr_code, billcateg_code, int_dom,
           sum(coalesce(billed_amount, 0)) as billed, sum(coalesce(settl_total, 0)) as settled
    from sta_billing
    where source_table = 'settle_detail' and bsp_code is not null and bill_period is not null
    group by all
)
select bsp_code, bill_period, if(o.side is null, 'new', if(n.side is null, 'old', 'both')) as presence,
       o.air_code as old_air_code, n.air_code as new_air_code, agent_code, curr_code, billcateg_code, int_dom,
       o.billed as old_billed, n.billed as new_billed, coalesce(o.billed, 0) - coalesce(n.billed, 0) as billed_diff,
       o.settled as old_settled, n.settled as new_settled,
       coalesce(o.settled, 0) - coalesce(n.settled, 0) as settled_diff
from (select * from totals where side = 'old') o
full join (select * from totals where side = 'new') n
    using (bsp_code, bill_period, airline, agent_code, curr_code, billcateg_code, int_dom)
where presence <> 'both' or billed_diff <> 0
