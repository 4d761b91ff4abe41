with totals as (
    select side, bsp_code, bill_period, air_code, if(side = 'new', trim(air_code, ' '), air_code) as airline,
           trnc, rpsi, form_code, int_dom, billcateg_code,
           sum(scu_issued_count)::bigint as scu_issued, sum(std_issued_count)::bigint as std_issued,
           sum(scu_cancelled_count)::bigint as scu_cancelled, sum(std_cancelled_count)::bigint as std_cancelled,
           sum(cccf_tc_count)::bigint as cccf_tc
    from sta_billing
    where source_table = 'air_statis' and bsp_code is not null and bill_period is not null
    group by all
)
select bsp_code, bill_period, if(o.side is null, 'new', if(n.side is null, 'old', 'both')) as presence,
       o.air_code as old_air_code, n.air_code as new_air_code, trnc, rpsi, form_code, int_dom, billcateg_code,
       coalesce(o.scu_issued, 0) as old_scu_issued, coalesce(n.scu_issued, 0) as new_scu_issued,
       old_scu_issued - new_scu_issued as scu_issued_diff,
       coalesce(o.std_issued, 0) as old_std_issued, coalesce(n.std_issued, 0) as new_std_issued,
       old_std_issued - new_std_issued as std_issued_diff,
       coalesce(o.scu_cancelled, 0) as old_scu_cancelled, coalesce(n.scu_cancelled, 0) as new_scu_cancelled,
       old_scu_cancelled - new_scu_cancelled as scu_cancelled_diff,
       coalesce(o.std_cancelled, 0) as old_std_cancelled, coalesce(n.std_cancelled, 0) as new_std_cancelled,
       old_std_cancelled - new_std_cancelled as std_cancelled_diff,
       coalesce(o.cccf_tc, 0) as old_cccf_tc, coalesce(n.cccf_tc, 0) as new_cccf_tc,
       old_cccf_tc - new_cccf_tc as cccf_tc_diff
from (select * from totals where side = 'old') o
full join (select * from totals where side = 'new') n
    using (bsp_code, bill_period, airline, trnc, rpsi, form_code, int_dom, billcateg_code)
where presence <> 'both' or o.scu_issued <> n.scu_issued or o.std_issued <> n.std_issued
   or o.scu_cancelled <> n.scu_cancelled or o.std_cancelled <> n.std_cancelled or o.cccf_tc <> n.cccf_tc
