with documents as (
    select file_name, side, list(distinct trim(record[26:39], ' ')) as members
    from hot_sectioned_records semi join (select * from missing_files where output_group = 'HOT') using (file_name)
    where record_key = 'BKS24' and trim(record[26:39], ' ') <> ''
    group by all
)
select o.file_name as old_file_name, n.file_name as new_file_name,
       len(list_intersect(o.members, n.members)) / len(list_distinct(o.members || n.members)) as similarity
from documents o join documents n on o.side = 'old' and n.side = 'new'
where similarity >= 0.5
