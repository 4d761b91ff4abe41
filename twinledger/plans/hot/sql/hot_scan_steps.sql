-- The forward scan under both layouts. `i` and `j` are the places of the heads at each step.
with recursive steps (id, step, status, i, j) as (
    select id, 0::bigint, 'pair', 0, 0 from hot_section_lists
    union all
    select id, step + 1,
           case when i > len(olds) then 'new_leftover'
                when j > len(news) then 'old_leftover'
                when old_tags[i] = new_tags[j] then 'pair'
                when not list_contains(old_tags, new_tags[j]) then 'new_extra'
                when news[j].cancelled and not olds[i].cancelled then 'new_extra'
                else 'old_extra' end,
           i, j
    from (select id, step, i + (status not like 'new%')::int as i, j + (status not like 'old%')::int as j from steps)
    join hot_section_lists using (id)
    where i <= len(olds) or j <= len(news)
)
select layout_name, file_name, agent_code, section_name, step, status,
       if(status like 'new%', news[j].record_key, olds[i].record_key) as record_key,
       if(status like 'new%', null, olds[i].line_no) as old_line_no,
       if(status like 'old%', null, news[j].line_no) as new_line_no,
       olds[i].cancelled as old_head_cancelled
from steps join hot_section_lists using (id)
where step > 0
