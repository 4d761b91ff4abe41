select source_table, side, bsp_code, 'N' as bop_flag, count(*) as row_count,
       coalesce(sum(billed_amount), 0) as billed_amount
from sta_billing
group by all
