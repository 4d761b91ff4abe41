-- Everything that differs within the files that both sides have, in the columns of the report.
select file_name, '' as airline_code, agent_code, section_name as document_number, '' as record_key,
       '' as field_name, old_value, new_value, comment
from hot_missing_sections
union all
select file_name, airline_code, agent_code, section_name, record_key, '', old_value, new_value, comment
from hot_extra_records join hot_airline_attribution using (file_name, agent_code)
union all
select file_name, airline_code, agent_code, section_name, record_key, field_name, old_value, new_value, comment
from hot_field_diffs join hot_airline_attribution using (file_name, agent_code)
