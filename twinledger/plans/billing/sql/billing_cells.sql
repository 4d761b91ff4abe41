-- What each system bills per airline and agent. Only the agent may be unknown.
select bsp_code, bill_period, trim(air_code, ' ') as air_code, agent_code, curr_code,
       coalesce(sum(billed_amount) filter (side = 'old'), 0) as old_billed,
       coalesce(sum(billed_amount) filter (side = 'new'), 0) as new_billed, old_billed - new_billed as diff
from sta_billing
where source_table = 'settle_detail' and bsp_code || bill_period || air_code || curr_code is not null
group by 1, 2, 3, 4, 5
