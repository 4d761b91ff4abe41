-- The records that are no rejects, each with the first line of its payment if it is in one.
with typed as (
    select records.*, section_path, content, starts, widths, docnum_field, date_field,
           coalesce(content['group'] in ('true', '1'), false) as grouped
    from csi_family_records records
    join (select * from csi_cap_sections union all select * from csi_dish_sections)
        using (file_name, side, line_no, record_key)
    join layout_types using (record_key)
    where layout_name = 'csi' and format_name = family and length(record) > 3
)
select *, if(grouped, coalesce(max(if(content['groupend'] in ('true', '1'), line_no, null)) over section,
                               min(line_no) over section), null) as first_line_no
from typed
window section as (partition by file_name, side, section_path, grouped order by line_no)
