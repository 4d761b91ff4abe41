with days as (
    select pairs.bsp_code, pairs.process_date, count(*) as pairs, count(reported.bsp_code) as differing
    from ticket_pairs pairs left join reported_pairs reported using (old_trans_seq, new_trans_seq)
    where pairs.process_date is not null
    group by all
)
select *, differing / pairs as rate, sum(differing) over week / sum(pairs) over week as week_rate
from days
window week as (partition by bsp_code order by process_date range interval 6 days preceding)
