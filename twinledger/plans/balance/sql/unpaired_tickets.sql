select side, trans_seq, bsp_code, orig_filename, doc_num, trnc, bal_pay,
       case when orig_filename || bill_period || bsp_code || trnn || doc_num || trnc || sequence is null
            then 'null_key'
            when not exists (select 1 from opr_inputfile_log other
                             where other.side <> own.side and file_type = 'RET' and file_status = 'COMPLETE'
                               and other.orig_filename = own.orig_filename and other.bill_period = own.bill_period)
            then 'no_file'
            when exists (select 1 from loaded_tickets other
                         where other.side <> own.side and other.orig_filename = own.orig_filename
                           and other.bill_period = own.bill_period and other.bsp_code = own.bsp_code
                           and other.trnn = own.trnn and other.doc_num = own.doc_num and other.sequence = own.sequence)
            then 'trnc_changed'
            else 'absent' end as cause
from loaded_tickets own
anti join (select 'old' as side, old_trans_seq as trans_seq from ticket_pairs
           union select 'new', new_trans_seq from ticket_pairs) using (side, trans_seq)
