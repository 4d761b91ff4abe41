select bsp_code, process_date, n.orig_filename, n.sysprovider_code, n.air_code, n.agent_code, n.dais, n.doc_num,
       n.trnc, n.nrid, n.tour_code, n.aeba, n.apbc, n.tdam, n.tax_total, n.cotp1, n.cort1, n.coam1, n.cort2,
       n.coam2, n.cotp2, n.actual_cc_total, (n.actual_ca_total + n.pseudo_cash)::decimal(38, 2) as cash_total,
       nullif(coalesce(o.agt_markup, 0), coalesce(n.agt_markup, 0)) as old_agt_markup,
       nullif(coalesce(n.agt_markup, 0), coalesce(o.agt_markup, 0)) as new_agt_markup,
       nullif(coalesce(o.bal_pay, 0), coalesce(n.bal_pay, 0)) as old_bal_pay,
       nullif(coalesce(n.bal_pay, 0), coalesce(o.bal_pay, 0)) as new_bal_pay,
       nullif(coalesce(o.cmfa, 0), coalesce(n.cmfa, 0)) as old_cmfa,
       nullif(coalesce(n.cmfa, 0), coalesce(o.cmfa, 0)) as new_cmfa,
       nullif(coalesce(o.tax_credit, 0), coalesce(n.tax_credit, 0)) as old_tax_credit,
       nullif(coalesce(n.tax_credit, 0), coalesce(o.tax_credit, 0)) as new_tax_credit,
       nullif(coalesce(o.ticket_credit, 0), coalesce(n.ticket_credit, 0)) as old_ticket_credit,
       nullif(coalesce(n.ticket_credit, 0), coalesce(o.ticket_credit, 0)) as new_ticket_credit,
       nullif(coalesce(o.tax_ca, 0), coalesce(n.tax_ca, 0)) as old_tax_ca,
       nullif(coalesce(n.tax_ca, 0), coalesce(o.tax_ca, 0)) as new_tax_ca,
       nullif(coalesce(o.ticket_ca, 0), coalesce(n.ticket_ca, 0)) as old_ticket_ca,
       nullif(coalesce(n.ticket_ca, 0), coalesce(o.ticket_ca, 0)) as new_ticket_ca,
       nullif(coalesce(o.eff_cms_a, 0), coalesce(n.eff_cms_a, 0)) as old_eff_cms_a,
       nullif(coalesce(n.eff_cms_a, 0), coalesce(o.eff_cms_a, 0)) as new_eff_cms_a,
       nullif(coalesce(o.eff_cms_r, 0), coalesce(n.eff_cms_r, 0)) as old_eff_cms_r,
       nullif(coalesce(n.eff_cms_r, 0), coalesce(o.eff_cms_r, 0)) as new_eff_cms_r,
       nullif(coalesce(o.std_cms_a, 0), coalesce(n.std_cms_a, 0)) as old_std_cms_a,
       nullif(coalesce(n.std_cms_a, 0), coalesce(o.std_cms_a, 0)) as new_std_cms_a,
       nullif(coalesce(o.std_cms_r, 0), coalesce(n.std_cms_r, 0)) as old_std_cms_r,
       nullif(coalesce(n.std_cms_r, 0), coalesce(o.std_cms_r, 0)) as new_std_cms_r,
       nullif(coalesce(o.sup_cms_a, 0), coalesce(n.sup_cms_a, 0)) as old_sup_cms_a,
       nullif(coalesce(n.sup_cms_a, 0), coalesce(o.sup_cms_a, 0)) as new_sup_cms_a,
       nullif(coalesce(o.sup_cms_r, 0), coalesce(n.sup_cms_r, 0)) as old_sup_cms_r,
       nullif(coalesce(n.sup_cms_r, 0), coalesce(o.sup_cms_r, 0)) as new_sup_cms_r,
       nullif(coalesce(o.comm_tax, 0), coalesce(n.comm_tax, 0)) as old_comm_tax,
       nullif(coalesce(n.comm_tax, 0), coalesce(o.comm_tax, 0)) as new_comm_tax,
       nullif(coalesce(o.toca_total, 0), coalesce(n.toca_total, 0)) as old_toca_total,
       nullif(coalesce(n.toca_total, 0), coalesce(o.toca_total, 0)) as new_toca_total,
       nullif(coalesce(o.air_cc_pymt, 0), coalesce(n.air_cc_pymt, 0)) as old_air_cc_pymt,
       nullif(coalesce(n.air_cc_pymt, 0), coalesce(o.air_cc_pymt, 0)) as new_air_cc_pymt,
       nullif(coalesce(o.net_fare, 0), coalesce(n.net_fare, 0)) as old_net_fare,
       nullif(coalesce(n.net_fare, 0), coalesce(o.net_fare, 0)) as new_net_fare,
       nullif(nullif(trim(o.esac, ' '), ''), nullif(trim(n.esac, ' '), '')) as old_esac,
       nullif(nullif(trim(n.esac, ' '), ''), nullif(trim(o.esac, ' '), '')) as new_esac,
       nullif(nullif(trim(o.cotp1, ' '), ''), nullif(trim(n.cotp1, ' '), '')) as old_cotp1,
       nullif(nullif(trim(n.cotp1, ' '), ''), nullif(trim(o.cotp1, ' '), '')) as new_cotp1,
       nullif(nullif(trim(o.nr_method, ' '), ''), nullif(trim(n.nr_method, ' '), '')) as old_nr_method,
       nullif(nullif(trim(n.nr_method, ' '), ''), nullif(trim(o.nr_method, ' '), '')) as new_nr_method,
       if(o.reject_flag = 'Y', 'Y', null) as old_reject_flag, if(n.reject_flag = 'Y', 'Y', null) as new_reject_flag,
       nullif(nullif(trim(o.carf, ' '), ''), nullif(trim(n.carf, ' '), '')) as old_carf,
       nullif(nullif(trim(n.carf, ' '), ''), nullif(trim(o.carf, ' '), '')) as new_carf,
       nullif(nullif(o.sptp, ''), nullif(n.sptp, '')) as old_sptp,
       nullif(nullif(n.sptp, ''), nullif(o.sptp, '')) as new_sptp,
       nullif(nullif(o.int_dom, ''), nullif(n.int_dom, '')) as old_int_dom,
       nullif(nullif(n.int_dom, ''), nullif(o.int_dom, '')) as new_int_dom,
       old_trans_seq, new_trans_seq, o.daily_hot_date, null::varchar as reason
from reported_pairs
