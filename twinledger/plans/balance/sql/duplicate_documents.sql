select side, air_code, trim(doc_num, ' ') as doc_num, trnc, count(*) as tickets,
       count(distinct inputfile_log_seq) as loads, min(trans_seq) as first_trans_seq,
       list_sum(list(coalesce(bal_pay, 0) order by trans_seq)[2:]) as excess_bal_pay
from loaded_tickets
where air_code is not null and doc_num is not null and trnc is not null
group by 1, 2, 3, 4
having count(*) > 1
