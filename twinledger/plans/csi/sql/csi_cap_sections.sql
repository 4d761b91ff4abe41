with trailers as (
    select file_name, side, line_no, trim(record[13:27], ' ') as merchant,
           row_number() over (partition by file_name, side, merchant order by line_no) as visit,
           'TBT' || merchant || if(visit > 1, '#' || visit, '') as directory
    from csi_family_records
    where record_key = 'TBT'
)
select file_name, side, line_no, record_key,
       coalesce(
           if(record_key in ('CBR', 'COR', 'COT', 'COA'),
              lead(directory || '/' || merchant || 'Detail' ignore nulls) over file, null),
           last_value(if(record_key = 'TFS', 'TFS', directory || '/TBT' || merchant) ignore nulls) over file,
           'TFH') as section_path
from csi_family_records left join trailers using (file_name, side, line_no)
where family = 'cap'
window file as (partition by file_name, side order by line_no)
