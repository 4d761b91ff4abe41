-- The sectioned records, with a name of its own for every section that a later one replaces.
with counted as (
    select *, dense_rank() over (
               partition by file_name, side, agent_code, section_name order by first_line_no desc) - 1 as later
    from hot_sectioned_records
)
select * exclude (later)
       replace (if(later > 0, section_name || ' (replaced ' || later || ')', section_name) as section_name)
from counted
