with latest as (
    select side, inputfile_log_seq, count(*) over (partition by side, orig_filename) as loads
    from opr_inputfile_log
    where file_type = 'RET' and file_status = 'COMPLETE' and orig_filename is not null
    qualify row_number() over (
        partition by side, orig_filename order by start_datetime desc nulls last, inputfile_log_seq desc) = 1
)
select side, trans_seq, orig_filename, inputfile_log_seq, doc_num, trnc, bal_pay, loads
from loaded_tickets join latest using (side, inputfile_log_seq)
