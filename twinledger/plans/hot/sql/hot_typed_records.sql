-- The records that are no rejects, once under the layout in force and once under the proposed one.
select records.*, layout_name, content, starts, widths, airline_field,
       coalesce(substr(record, starts['TRNC'], widths['TRNC']), '') as trnc,
       coalesce(substr(record, starts[content['elementname']], widths[content['elementname']]) = 'CANX', false)
           as cancelled
from hot_sectioned_records records
join layout_types using (record_key)
where layout_name in ('hot', 'hot_next') and length(record) > 17
