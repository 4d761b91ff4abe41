-- `lengths[k + 1]` is the longest common subsequence of the first `i` old and the first `k` new tags.
with recursive rows_of_table (id, i, lengths) as (
    select id, 0, [0 for k in range(len(new_tags) + 1)]
    from hot_section_lists
    where layout_name = 'hot' and old_tags <> new_tags
    union all
    select id, i + 1, [list_max(best[1:k + 1]) for k in range(len(best))]
    from (select id, i,
                 [if(k > 0 and new_tags[k] = old_tags[i + 1], lengths[k] + 1, lengths[k + 1])
                  for k in range(len(lengths))] as best
          from rows_of_table join hot_section_lists using (id)
          where i < len(old_tags))
), extras as (
    select file_name, agent_code, section_name, count(*) as scan_extras
    from hot_align_sequential
    where status <> 'pair'
    group by all
)
select file_name, agent_code, section_name, len(olds) as old_records, len(news) as new_records,
       lengths[-1]::bigint as common, old_records + new_records - 2 * common as minimal_extras, scan_extras
from rows_of_table
join hot_section_lists using (id)
join extras using (file_name, agent_code, section_name)
where i = len(olds)
