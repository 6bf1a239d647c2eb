with split as (
    select doc_id, coalesce(text, '') as text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) as lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), windows as (
    select doc_id, place, word || ' ' || lead(word, 1) over in_order || ' ' || lead(word, 2) over in_order as spelled
    from placed window in_order as (partition by doc_id order by place)
), repeated as (
    select doc_id, place from windows where spelled is not null
    qualify count(*) over (partition by doc_id, spelled) > 1
), covered as (
    select doc_id, count(distinct place) as n_covered
    from (select doc_id, unnest([place, place + 1, place + 2]) as place from repeated) group by doc_id
)
select doc_id, len(words) as n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(n_covered, 0) as n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split left join covered using (doc_id)
