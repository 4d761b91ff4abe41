-- The sides of each file that a market and day's listing reaches. Takes a file to lie in one folder.
with copies as (
    select 'HOT' as output_group, file_name, side, folder from hot_lines
    union
    select 'CSI', file_name, side, folder
    from csi_lines join csi_file_identity using (file_name, side)
    where family <> 'other'
)
select copies.output_group, bsp_code, run_date, file_name,
       bool_or(side = 'old') as in_old, bool_or(side = 'new') as in_new
from pair_with_baseline listing
join copies on copies.output_group = listing.output_group
           and folder || file_name = if(side = 'old', baseline_path, path)
group by all
