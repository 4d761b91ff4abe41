with recursive shared_sections as (
    select file_name, section_path
    from (select * from csi_cap_sections union all select * from csi_dish_sections)
    group by all
    having count(distinct side) = 2
), lists as materialized (
    select row_number() over () as id, file_name, section_path, document,
           coalesce(list(record_key order by line_no) filter (side = 'old'), []) as old_keys,
           coalesce(list(record_key order by line_no) filter (side = 'new'), []) as new_keys,
           list(line_no order by line_no) filter (side = 'old') as old_lines,
           list(line_no order by line_no) filter (side = 'new') as new_lines
    from csi_usable_records
    left join csi_payments using (file_name, side, section_path, first_line_no)
    semi join shared_sections using (file_name, section_path)
    group by file_name, section_path, document, occurrence
    having document is null or count(distinct side) = 2
), steps (id, status, i, j) as (
    select id, 'start', 0, 0 from lists
    union all
    select id,
           case when i > len(old_keys) then 'new_leftover'
                when j > len(new_keys) then 'old_leftover'
                when old_keys[i] = new_keys[j] then 'pair'
                when list_contains(old_keys, new_keys[j]) then 'old_extra'
                else 'new_extra' end,
           i, j
    from (select id, i + (status not like 'new%')::int as i, j + (status not like 'old%')::int as j from steps)
    join lists using (id)
    where i <= len(old_keys) or j <= len(new_keys)
)
select file_name, if(status like 'new%', null, old_lines[i]) as old_line_no,
       if(status like 'old%', null, new_lines[j]) as new_line_no, section_path, document, status,
       if(status like 'new%', new_keys[j], old_keys[i]) as record_key
from steps join lists using (id)
where status <> 'start'
