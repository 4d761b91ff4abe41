select bsp_code, bill_period, trim(air_code, ' ') as air_code, trim(agent_code, ' ') as agent_code, curr_code,
       sum(billed) as billing_diff, sum(payable) as ticket_diff, sum(billed - payable) as unexplained
from (select bsp_code, bill_period, air_code, agent_code, curr_code, diff as billed, 0 as payable from billing_cells
      union all
      select bsp_code, bill_period, air_code, agent_code, curr_code, 0,
             coalesce(if(side = 'old', bal_pay, -bal_pay), 0)
      from loaded_tickets
      where reject_flag is distinct from 'Y')
where bsp_code || bill_period || air_code || agent_code || curr_code is not null
group by 1, 2, 3, 4, 5
having billing_diff <> 0 or ticket_diff <> 0
