-- Each pair, with the whole old ticket in `o` and the whole new one in `n`.
select o.trans_seq as old_trans_seq, n.trans_seq as new_trans_seq, bsp_code, n.process_date, o, n
from loaded_tickets o
join loaded_tickets n using (orig_filename, bill_period, bsp_code, trnn, doc_num, trnc, sequence)
where o.side = 'old' and n.side = 'new'
