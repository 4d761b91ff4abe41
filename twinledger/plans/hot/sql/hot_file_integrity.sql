with numbered as (
    select *, if(regexp_full_match(record[4:11], '[0-9]{8}'), record[4:11], null)::bigint as number
    from hot_sectioned_records
), expected as (
    select *, if(record like 'BFH%', 1,
                 coalesce(lag(number ignore nulls) over (partition by file_name, side order by line_no), 0) + 1) as due
    from numbered
)
select file_name, side, count(record) as records,
       coalesce(arg_min(record, line_no) like 'BFH%', false) as has_header,
       coalesce(arg_max(record, line_no) like 'BFT%', false) as has_trailer,
       count(record) - count(number) as unnumbered, count(*) filter (number <> due) as sequence_breaks,
       has_header and has_trailer and unnumbered = 0 and sequence_breaks = 0 as sound
from (select distinct file_name, side from hot_lines) left join expected using (file_name, side)
group by file_name, side
