select side, bsp_code, bill_period, curr_code,
       coalesce(sum(billed_amount) filter (source_table = 'settle_summary'), 0) as summary_billed,
       coalesce(sum(billed_amount) filter (source_table = 'settle_detail'), 0) as detail_billed,
       coalesce(sum(billed_amount) filter (source_table = 'remit_summary'), 0) as remit_billed,
       greatest(summary_billed, detail_billed, remit_billed) - least(summary_billed, detail_billed, remit_billed)
           as spread,
       spread = 0 as balanced
from sta_billing
where source_table in ('settle_summary', 'settle_detail', 'remit_summary')
group by side, bsp_code, bill_period, curr_code
