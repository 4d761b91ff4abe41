select bsp_code, bill_period, trim(air_code, ' ') as air_code, curr_code,
       count(*) filter (side = 'old') as old_postings, count(*) filter (side = 'new') as new_postings,
       coalesce(sum(billed_amount) filter (side = 'old'), 0) as old_billed,
       coalesce(sum(billed_amount) filter (side = 'new'), 0) as new_billed, old_billed - new_billed as billed_diff
from sta_billing
where source_table = 'settle_summary' and bsp_code || bill_period || air_code || curr_code is not null
group by 1, 2, 3, 4
