select *
from paired_tickets pairs
where process_date is not null
  and (coalesce(nullif(o.nr_method, ''), '0') <> coalesce(nullif(n.nr_method, ''), '0')
       or nullif(o.reject_flag, '') <> nullif(n.reject_flag, '')
       or exists (select 1 from ticket_measure_diffs
                  where old_trans_seq = pairs.old_trans_seq and new_trans_seq = pairs.new_trans_seq
                    and measure not in ('comm_tax', 'toca_total')))
