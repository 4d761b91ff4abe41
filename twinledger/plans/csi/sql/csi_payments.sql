with payments as (
    select file_name, side, first_line_no, section_path, arg_min(record_key, line_no) as first_key,
           arg_max(record_key, line_no) as last_key, count(*) as records,
           arg_max(trim(substr(record, starts[docnum_field], widths[docnum_field]), ' '), line_no) as number,
           first(substr(record, starts['FPAM'], widths['FPAM']) order by line_no) as cents
    from csi_usable_records
    where grouped
    group by all
)
select file_name, side, first_line_no, section_path,
       if(regexp_full_match(number, '[0-9]+'), number, '0')::bigint as document,
       row_number() over (partition by file_name, side, section_path, document order by first_line_no) as occurrence,
       first_key, last_key, records,
       (if(regexp_full_match(cents, '-?[0-9]+'), cents, null)::decimal(16, 0) * 0.01)::decimal(18, 2) as amount
from payments
