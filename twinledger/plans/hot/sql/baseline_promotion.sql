with decisions as (
    select file_name, coalesce(any_value(n), 0) as unexplained,
           case when bool_and(side = 'new') then 'added' when bool_and(side = 'old') then 'retained'
                when unexplained = 0 then 'promoted' else 'held' end as action
    from hot_lines
    left join (select file_name, count(*) as n from hot_file_findings where comment = '' group by all) using (file_name)
    group by file_name
)
select file_name, action, unexplained, count(*) as lines, sum(length(line))::bigint as characters
from decisions join hot_lines using (file_name)
where side = if(action in ('added', 'promoted'), 'new', 'old')
group by all
