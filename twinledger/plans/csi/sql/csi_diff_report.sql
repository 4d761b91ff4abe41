with findings as (
    select file_name, side, section_path, error_type, error_description, record_name, document_number,
           old_value, new_value, '' as field_name
    from csi_missing_payments
    union all
    select file_name, side, section_path, error_type, error_description, record_name, '', old_value, new_value, ''
    from csi_extra_records
    union all
    select file_name, 'new', section_path, error_type, error_description, record_name, document_number,
           old_value, new_value, field_name
    from csi_field_diffs
), dates as (
    select steps.file_name, string_split(steps.section_path, '/')[:-2] as directory,
           ':' || arg_max(substr(record, starts[date_field], widths[date_field]), line_no) as csi_date
    from csi_align_records steps
    join csi_usable_records records on records.file_name = steps.file_name and side = 'new' and line_no = new_line_no
    where status = 'pair' and date_field is not null
    group by all
)
select bsp_code, run_date, file_name, coalesce(csi_date, '') as csi_date, pca, airline, family, error_type,
       error_description, record_name, document_number, old_value, new_value, field_name
from (select *, string_split(section_path, '/')[:-2] as directory from findings)
join csi_file_identity using (file_name, side)
left join dates using (file_name, directory)
join listed_files using (file_name)
where output_group = 'CSI' and in_old and in_new
union all
select bsp_code, run_date, file_name, '', '', '', '', '', '', '', '', if(in_old, 'Y', 'N'), if(in_new, 'Y', 'N'), ''
from listed_files
where output_group = 'CSI' and in_old <> in_new
