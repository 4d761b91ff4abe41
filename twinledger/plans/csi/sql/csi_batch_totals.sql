with records as (
    select file_name, side, line_no, record_key <> 'CBR' as closes,
           substr(record, starts['PCNT'], widths['PCNT']) as number,
           substr(record, starts[if(closes, 'TOTL', 'FPAM')], widths[if(closes, 'TOTL', 'FPAM')]) as cents,
           if(regexp_full_match(cents, '-?[0-9]+'), cents, null)::decimal(30, 0) * 0.01 as money,
           count(*) filter (closes) over (partition by file_name, side order by line_no desc) as batch
    from csi_usable_records
    where record_key in ('CBR', if(family = 'cap', 'TBT', 'CBT'))
)
select file_name, side, max(line_no) as line_no, count(*) - 1 as payments,
       sum(if(closes, 0, coalesce(money, 0))) as amount,
       max(if(regexp_full_match(number, '-?[0-9]+'), number, null)::bigint) as stated_payments,
       (max(money) filter (closes))::decimal(38, 2) as stated_amount,
       coalesce(payments = stated_payments and amount = stated_amount, false) as balanced
from records
where batch > 0
group by file_name, side, batch
