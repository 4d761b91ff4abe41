with totals as (
    select side, bsp_code, bill_period, agent_code, if(side = 'old', trim(agent_code, ' '), agent_code) as agent,
           curr_code, billcateg_code, int_dom,
           sum(coalesce(billed_amount, 0)) as billed, sum(coalesce(total, 0)) as remitted
    from sta_billing
    where source_table = 'remit_summary' and bsp_code is not null and bill_period is not null
    group by all
)
select bsp_code, bill_period, if(o.side is null, 'new', if(n.side is null, 'old', 'both')) as presence,
       o.agent_code as old_agent_code, n.agent_code as new_agent_code, curr_code, billcateg_code, int_dom,
       o.billed as old_billed, n.billed as new_billed, coalesce(o.billed, 0) - coalesce(n.billed, 0) as billed_diff,
       o.remitted as old_remitted, n.remitted as new_remitted,
       coalesce(o.remitted, 0) - coalesce(n.remitted, 0) as remitted_diff
from (select * from totals where side = 'old') o
full join (select * from totals where side = 'new') n
    using (bsp_code, bill_period, agent, curr_code, billcateg_code, int_dom)
where presence <> 'both' or billed_diff <> 0 or remitted_diff <> 0
