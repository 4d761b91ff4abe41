select distinct tickets.*, orig_filename, bill_period, start_datetime::date as process_date
from bsd_ticket tickets join opr_inputfile_log using (side, inputfile_log_seq)
where file_type = 'RET' and file_status = 'COMPLETE'
