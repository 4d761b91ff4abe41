with agents as (
    select bsp_code, n.curr_code, n.agent_code, count(*) as pairs, sum(diff) as net_diff, sum(abs(diff)) as gross_diff
    from paired_tickets join ticket_measure_diffs using (old_trans_seq, new_trans_seq, bsp_code)
    where measure = 'bal_pay' and n.agent_code is not null and n.curr_code is not null
    group by all
)
select bsp_code, curr_code,
       (row_number() over (partition by bsp_code, curr_code order by gross_diff desc, agent_code))::int as place,
       agent_code, pairs, net_diff, gross_diff
from agents
qualify place <= 10
