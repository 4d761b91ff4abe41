with lowered as (
    select coalesce(lang, 'und') as lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as text
    from documents),
pieces as (
    select lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') as words
    from lowered),
places as (select lang, words, unnest(generate_series(1, len(words))) as place from pieces),
phrases as (
    select lang, array_to_string(words[place:last_word], ' ') as phrase
    from (select *, unnest(generate_series(place, least(place + 3, len(words)))) as last_word from places)),
frequent as (
    select lang, phrase, string_split(phrase, ' ') as words, count(*) as f from phrases group by 1, 2 having f >= 30),
cuts as (select *, unnest(range(1, len(words))) as cut from frequent),
scored as (
    select c.lang, c.phrase, c.f as a, l.f as l, r.f as r, (2000000::hugeint * c.f // (l.f + r.f))::bigint as score
    from cuts c
    join frequent l on l.lang = c.lang and l.words = c.words[:cut]
    join frequent r on r.lang = c.lang and r.words = c.words[cut + 1:]
    qualify row_number() over (partition by c.lang, c.phrase order by score, cut) = 1),
contained as (
    select lang, f, array_to_string(words[cut:last_word], ' ') as phrase
    from (select *, unnest(generate_series(cut + 1, len(words))) as last_word from cuts)
    where cut > 1 or last_word < len(words)),
sizes as (select lang, sum(len(words))::bigint as n from pieces group by lang)
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank,
       phrase, a, l, r, n, score
from scored s join sizes using (lang)
where not exists (select 1 from contained c where c.lang = s.lang and c.phrase = s.phrase and 100 * f >= 80 * a)
qualify rank <= 2000
