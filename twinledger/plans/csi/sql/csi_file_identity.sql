with families as (
    select file_name, side,
           case arg_min(record_key, line_no) when 'TFH' then 'cap' when 'CFH' then 'dish' else 'other' end as family
    from (select distinct file_name, side from csi_lines) left join csi_stripped_records using (file_name, side)
    group by all
)
select *,
       case when family = 'cap' then 'AMEX'
            when family = 'other' or file_name like 'c%' then ''
            when length(file_name) = 12 and file_name[12] in ('1', '2') then file_name[5:8]
            when length(file_name) in (7, 8, 12, 13) then file_name[1:2]
            else '' end as pca,
       if(family = 'dish' and file_name like 'c%', right(file_name, 3), '') as airline
from families
