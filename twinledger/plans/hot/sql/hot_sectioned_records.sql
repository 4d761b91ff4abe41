with content as (
    select *, case when record[1:3] in ('BFH', 'BCH', 'BCT', 'BFT', 'BOH', 'BKT') then record[1:3]
                   when record_key in ('BOT93', 'BOT94') then record_key end as kind
    from hot_stripped_records
    qualify not bool_or(record[1] = 'A') over (partition by file_name, side order by line_no)
), opened as (
    select *, kind is not null and not (
               kind in ('BCT', 'BOT93', 'BOT94') and kind is not distinct from lag(kind ignore nulls) over file
           ) as opens,
           last_value(if(kind = 'BOH', trim(record[14:21], ' '), null) ignore nulls) over file as agent,
           last_value(kind ignore nulls) over file as open_kind
    from content
    window file as (partition by file_name, side order by line_no)
), numbered as (
    select *, sum(opens::int) over (partition by file_name, side order by line_no) as section_no,
           sum(opens::int) over (partition by file_name, side, open_kind order by line_no) as n
    from opened
)
select file_name, side, line_no, record, record_key, open_kind,
       if(open_kind in ('BOH', 'BKT', 'BOT93', 'BOT94'), coalesce(agent, ''), '') as agent_code,
       case open_kind
           when 'BFH' then 'BFH01-' || (n + 1) when 'BCH' then 'BCH02-' || n
           when 'BCT' then 'BCT95-' || n when 'BFT' then 'BFT99-' || n when 'BOH' then 'BOH03'
           when 'BKT' then coalesce(
               arg_max(trim(record[29:38], ' '), line_no) filter (record_key = 'BKS24') over section, 'None')
           else coalesce(open_kind, 'BFH01')
       end as section_name,
       min(line_no) over section as first_line_no
from numbered
window section as (partition by file_name, side, section_no)
