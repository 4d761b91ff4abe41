with numbered as (
    select file_name, agent_code, section_name, record_key, trnc, side, line_no,
           row_number() over (partition by file_name, side, first_line_no, record_key, trnc order by line_no)
               as occurrence
    from hot_usable_records
    semi join (select * from hot_kept_sections where has_match) using (file_name, side, first_line_no)
)
select file_name, agent_code, section_name, record_key, trnc, occurrence,
       case when n.side is null then 'old_extra' when o.side is null then 'new_extra' else 'pair' end as status,
       o.line_no as old_line_no, n.line_no as new_line_no
from (select * from numbered where side = 'old') o
full join (select * from numbered where side = 'new') n
    using (file_name, agent_code, section_name, record_key, trnc, occurrence)
