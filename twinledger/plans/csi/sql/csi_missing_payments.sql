with lone as (
    select *, coalesce(if(side = 'old', max(document) filter (side = 'new') over section,
                          max(document) filter (side = 'old') over section) > document, false) as skipped
    from csi_payments
    where file_name in (
        select file_name from csi_file_identity where family <> 'other' group by all having count(*) = 2)
    window section as (partition by file_name, section_path)
    qualify count(*) over (partition by file_name, section_path, document, occurrence) = 1
)
select lone.file_name, lone.side, first_line_no, section_path,
       if(skipped and lone.side = 'new' and record[158:168] = '00000000000', 'D_CSI_72', 'D_CSI_pymt') as error_type,
       'lack of payment' as error_description, if(skipped, first_key || '-' || last_key, '') as record_name,
       ':' || document as document_number,
       if(lone.side = 'old', if(skipped, record[1:11], 'Y'), if(skipped, '', 'N')) as old_value,
       if(lone.side = 'new', if(skipped, record[1:11], 'Y'), if(skipped, '', 'N')) as new_value
from lone
join csi_stripped_records records
  on records.file_name = lone.file_name and records.side = lone.side and line_no = first_line_no
