-- The old and the new records of each matching section, under both layouts.
with items as (
    select *, {'line_no': line_no, 'record_key': record_key, 'tag': record_key || trnc, 'cancelled': cancelled} as item
    from hot_typed_records
    semi join (select * from hot_kept_sections where has_match) using (file_name, side, first_line_no)
)
select row_number() over () as id, layout_name, file_name, agent_code, section_name,
       coalesce(list(item order by line_no) filter (side = 'old'), []) as olds,
       coalesce(list(item order by line_no) filter (side = 'new'), []) as news,
       [one.tag for one in olds] as old_tags, [one.tag for one in news] as new_tags
from items
group by layout_name, file_name, agent_code, section_name
