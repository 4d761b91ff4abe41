-- Old minus new for agents and for airlines. A group with a null key stays apart by side.
with postings as (
    select *, if(side = 'old', 1, -1) as sign,
           if(code || curr_code || billcateg_code || int_dom is null, side, '') as apart
    from sta_billing
    join (select distinct parti_type, replace(process_type, 'PSEUDO ', '') as kind
          from ref_setup where source_table = 'parti_typ') using (parti_type)
    where source_table = 'parti_summary' and bsp_code is not null and bill_period is not null
)
select kind, bsp_code, bill_period, if(count(distinct side) = 2, 'both', min(side)) as presence,
       code, curr_code, billcateg_code, int_dom,
       coalesce(sum(sign * bal_pay_total), 0) as balance_diff,
       coalesce(sum(sign * (isu_tax_ca_total + isu_ticket_ca_total)), 0) as cash_diff,
       coalesce(sum(sign * (isu_tax_cc_total + isu_ticket_cc_total)), 0) as card_diff,
       coalesce(sum(sign * (adm_tax_ca_total + adm_ticket_ca_total)), 0) as adm_diff,
       coalesce(sum(sign * (refd_tax_ca_total + refd_ticket_ca_total)), 0) as refund_diff,
       coalesce(sum(sign * (acm_tax_ca_total + acm_ticket_ca_total)), 0) as acm_diff,
       coalesce(sum(sign * eff_cms_total), 0) as commission_diff,
       coalesce(sum(sign * isu_tax_ca_total), 0) as cash_tax_diff,
       coalesce(sum(sign * isu_tax_cc_total), 0) as card_tax_diff,
       coalesce(sum(sign * toca_total), 0) as toca_diff,
       coalesce(sum(sign * isu_eff_cms_total), 0) as issue_commission_diff
from postings
group by kind, bsp_code, bill_period, code, curr_code, billcateg_code, int_dom, apart
