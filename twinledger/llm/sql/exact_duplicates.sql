with texts as (
    select doc_id, length(coalesce(text, '')) as code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id, first_value(doc_id) over ranked as keep_id, count(*) over (partition by content) as group_size,
    row_number() over ranked = 1 as kept, sha256(content) as text_sha256
from texts
window ranked as (partition by content order by code_points desc, doc_id nulls last)
