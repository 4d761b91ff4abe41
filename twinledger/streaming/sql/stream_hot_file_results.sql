with files as (
    select distinct folder || file_name as path, file_name from hot_lines where side = 'new'
)
select bsp_code, run_date, path,
       case when has_old and has_new then 'compared' when has_old then 'old_only' when has_new then 'new_only'
            else 'absent' end as state,
       if(has_old and has_new, count(comment), (has_old or has_new)::bigint) as differences,
       if(has_old and has_new, count(*) filter (comment = ''), (has_old or has_new)::bigint) as unexplained
from pair_with_baseline
left join files using (path)
left join hot_file_findings using (file_name)
where output_group = 'HOT'
group by bsp_code, run_date, path, has_old, has_new
