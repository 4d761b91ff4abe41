-- The fields of the layouts that are known to be valid, with their own attributes in `element` and
-- those of their record type in `content`.
with formats as (
    select layout_name, unnest(regexp_extract_all(xml_text, '(?s)<format\s.*?</format>')) as xml
    from layout_files
    where layout_name in ('hot', 'hot_next', 'csi')
), contents as (
    select layout_name, regexp_extract(xml, 'name="([^"]*)"', 1) as format_name,
           unnest(regexp_extract_all(xml, '(?s)<content\s.*?</content>')) as xml
    from formats
), elements as (
    select layout_name, format_name, regexp_extract(xml, '<content[^>]*>') as head,
           unnest(regexp_extract_all(xml, '<element\s[^>]*>')) as tag,
           generate_subscripts(regexp_extract_all(xml, '<element\s[^>]*>'), 1) as place
    from contents
), attributes as (
    select *, [
        map(regexp_extract_all(text, '(\w+)="([^"]*)"', 1),
            [replace(replace(replace(replace(replace(
                 value, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&')
             for value in regexp_extract_all(text, '(\w+)="([^"]*)"', 2)])
        for text in [head, tag]] as maps
    from elements
)
select layout_name, format_name, place, maps[1] as content, maps[2] as element,
       maps[1]['name'] as record_key, maps[2]['name'] as field_name,
       maps[2]['position']::int as start, maps[2]['length']::int as width
from attributes
