with latest as (
    select *, (select count(distinct trans_seq) from bsd_ticket
               where side = loads.side and inputfile_log_seq = loads.inputfile_log_seq) as tickets
    from opr_inputfile_log loads
    where orig_filename is not null
    qualify row_number() over (
        partition by side, orig_filename order by start_datetime desc nulls last, inputfile_log_seq desc) = 1
)
select orig_filename,
       case when n.side is null then 'old_only' when o.side is null then 'new_only'
            when o.file_status is distinct from n.file_status then 'status'
            when o.bill_period is distinct from n.bill_period then 'period'
            when o.tickets <> n.tickets then 'tickets' end as outcome,
       o.file_status as old_status, n.file_status as new_status, o.bill_period as old_period,
       n.bill_period as new_period, o.tickets as old_tickets, n.tickets as new_tickets
from (select * from latest where side = 'old') o
full join (select * from latest where side = 'new') n using (orig_filename)
where outcome is not null
