with blocked as (
    select file_name, side, line_no, record_key, substr(record, starts['CUTP'], widths['CUTP']) as cutp,
           max(if(record like 'BOH%', line_no, null)) over file as block_line_no,
           last_value(if(record like 'BOH%', agent_code, null) ignore nulls) over file as agent_code
    from hot_usable_records
    window file as (partition by file_name, side order by line_no)
), blocks as (
    select file_name, side, block_line_no, cutp, agent_code, bool_or(record_key = 'BOT94') as closed,
           sum(if(field = 'BKS30.TDAM', amount, 0)) as gross,
           sum(if(field = 'BKP84.REMT', amount, 0)) as remittance,
           sum(if(field = 'BKS39.EFCO', amount, 0)) as commission,
           sum(if(field = 'BOT94.GROS', amount, 0)) as stated_gross,
           sum(if(field = 'BOT94.TREM', amount, 0)) as stated_remittance,
           sum(if(field = 'BOT94.TCOM', amount, 0)) as stated_commission
    from blocked join hot_field_values using (file_name, side, line_no)
    where block_line_no is not null and record_key in ('BKS30', 'BKP84', 'BKS39', 'BOT94')
    group by all
)
select file_name, side, block_line_no, cutp, agent_code, if(closed, 'mismatch', 'no_total') as problem,
       gross, remittance, commission, stated_gross, stated_remittance, stated_commission
from blocks
where not closed or gross <> stated_gross or remittance <> stated_remittance or commission <> stated_commission
