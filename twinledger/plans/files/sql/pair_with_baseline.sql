with outputs as (
    select *, regexp_replace(path, '/data/outbound/+(AsiaPacific|Europe)', '/data/baseline', 'g') as baseline_path
    from (select 'HOT' as output_group, * from select_hot_outputs
          union all select 'CSI', * from select_csi_outputs)
), copies as (
    select 'HOT' as kind, side, folder || file_name as found from hot_lines
    union select 'CSI', side, folder || file_name from csi_lines
)
select *,
       exists (select 1 from copies where kind = output_group and side = 'old' and found = baseline_path) as has_old,
       exists (select 1 from copies where kind = output_group and side = 'new' and found = path) as has_new
from outputs
