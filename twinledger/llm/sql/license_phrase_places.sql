with phrases(label, phrase) as (
    values ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
        ('reserved', ['all', 'rights', 'reserved'])
), texts as materialized (
    select row_number() over () as text_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from documents
), placed as (
    select text_no, unnest(words) as word, generate_subscripts(words, 1) - 1 as place from texts
), ahead as (
    select text_no, place, [word, lead(word) over onward, lead(word, 2) over onward] as next_words
    from placed
    window onward as (partition by text_no order by place)
), places as (
    select text_no, count(*) as n_base, min(place) as first_word, max(place) as last_word,
        string_agg(distinct label, ',' order by label) as base_labels
    from ahead join phrases on next_words[1] = phrase[1] and next_words[:len(phrase)] = phrase
    group by text_no
)
select doc_id, len(words) as n_words, coalesce(n_base, 0) as n_base, first_word, last_word,
    coalesce(base_labels, '') as base_labels
from texts left join places using (text_no)
