select bsp_code, daily_hot_date, air_code, trnc, curr_code,
       count(*) filter (side = 'old') as old_tickets, count(*) filter (side = 'new') as new_tickets,
       coalesce(sum(if(side = 'old', tdam, -tdam)), 0) as tdam_diff,
       coalesce(sum(if(side = 'old', tax_total, -tax_total)), 0) as tax_total_diff,
       coalesce(sum(if(side = 'old', eff_cms_a, -eff_cms_a)), 0) as eff_cms_a_diff,
       coalesce(sum(if(side = 'old', bal_pay, -bal_pay)), 0) as bal_pay_diff
from loaded_tickets
group by all
having old_tickets <> new_tickets or tdam_diff <> 0 or tax_total_diff <> 0 or eff_cms_a_diff <> 0 or bal_pay_diff <> 0
