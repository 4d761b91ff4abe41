select old_trans_seq, new_trans_seq, bsp_code, process_date, n.doc_num,
       (select count(*) from ticket_measure_diffs
        where old_trans_seq = pairs.old_trans_seq and new_trans_seq = pairs.new_trans_seq)::int as measures_differing,
       (coalesce(o.bal_pay, 0) - coalesce(n.bal_pay, 0))::decimal(38, 2) as bal_pay_diff
from reported_pairs pairs
