with texts as (
    select file_name, side, agent_code, section_name, list(record[1:3] || record[12:] order by line_no) as text
    from hot_sectioned_records semi join hot_kept_sections using (file_name, side, first_line_no)
    group by all
), names as (
    select file_name, string_agg(side, '+' order by side) as sides, count(distinct text) as versions
    from texts
    group by file_name, agent_code, section_name
)
select file_name, count(*) filter (sides = 'new+old') as "matched",
       count(*) filter (sides = 'new+old' and versions = 1) as unchanged,
       count(*) filter (sides = 'old') as old_only, count(*) filter (sides = 'new') as new_only
from names
group by all
