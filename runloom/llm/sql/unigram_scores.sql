with checksums as (
    -- CRC-32 of the id's digits, bit by bit; 3988292384 is the reversed polynomial.
    select doc_id, text, xor(4294967295, list_reduce(
        flatten(list_transform(string_split(doc_id::varchar, ''),
                               lambda digit: list_transform(range(8), lambda k: (ascii(digit)::bigint >> k) & 1))),
        lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295)) as crc
    from documents
), tokens as (
    select doc_id, crc % 5 = 1 as held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) as token
    from checksums
), counts as (
    select token, count(*) as n from tokens where not held_out group by token
), totals as (
    select coalesce(sum(n), 0)::bigint as train_tokens, count(*) as n_distinct from counts
)
select doc_id, held_out, count(*) as n_tokens, count(n) as n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5::double) / (train_tokens + 0.5::double * (n_distinct + 1)))) as base_score
from tokens left join counts using (token), totals
group by doc_id, held_out, train_tokens
