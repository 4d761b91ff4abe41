with claims as (
    select steps.file_name, steps.agent_code,
           last('air:' || substr(record, starts[airline_field], widths[airline_field])
                order by steps.section_name, old_line_no) as code
    from hot_align_sequential steps
    join hot_usable_records records on records.file_name = steps.file_name and side = 'old' and line_no = old_line_no
    where status = 'pair' and airline_field is not null and not contains(steps.section_name, ' (replaced ')
    group by all
)
select distinct file_name, agent_code, coalesce(code, '') as airline_code
from hot_kept_sections left join claims using (file_name, agent_code)
where has_match
