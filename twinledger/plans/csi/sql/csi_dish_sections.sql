with counted as (
    select *, count(*) filter (record_key = 'CFH') over file as transmission,
           count(*) filter (record_key in ('CFH', 'CIH')) over file as invoice
    from csi_family_records
    where family = 'dish'
    window file as (partition by file_name, side order by line_no)
), placed as (
    select *, 'CFH-' || transmission as f,
           f || '/CIH-' || coalesce(last_value(if(record_key = 'CIH', record[12:16], null) ignore nulls)
               over (partition by file_name, side, transmission order by line_no), '') as i,
           i || '/CBH-' || coalesce(last_value(if(record_key = 'CBH', record[55:62], null) ignore nulls)
               over (partition by file_name, side, invoice order by line_no), '') as b
    from counted
)
select file_name, side, line_no, record_key,
       last_value(case when record_key in ('CFH', 'CFT') then f || '/' || lower(record_key)
                       when record_key in ('CIH', 'CIT') then i || '/' || lower(record_key)
                       when record_key in ('CBH', 'CBT', 'CAT') then b || '/' || lower(record_key)
                       when record_key in ('CBR', 'COR', 'COT', 'COA') then b || '/detail' end ignore nulls)
           over (partition by file_name, side order by line_no) as section_path
from placed
