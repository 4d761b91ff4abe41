with amounts as (
    select side, trans_seq, measure, coalesce(amount, 0) as amount
    from loaded_tickets
    unpivot include nulls (amount for measure in (
        agt_markup, bal_pay, cmfa, tax_credit, ticket_credit, tax_ca, ticket_ca, eff_cms_a, eff_cms_r,
        std_cms_a, std_cms_r, sup_cms_a, sup_cms_r, comm_tax, toca_total, air_cc_pymt, net_fare))
)
select old_trans_seq, new_trans_seq, was.measure, bsp_code, process_date, was.amount as old_value,
       now.amount as new_value, (was.amount - now.amount)::decimal(38, 2) as diff
from ticket_pairs
join amounts was on was.side = 'old' and was.trans_seq = old_trans_seq
join amounts now on now.side = 'new' and now.trans_seq = new_trans_seq and now.measure = was.measure
where was.amount <> now.amount
