select
    doc_id,
    list_resize(words, 512, '[PAD]') as tokens,
    [(i < len(words))::int for i in range(512)] as attention_mask,
    len(words)::int as n_tokens,
    len(words) > 512 as truncated
from (select doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r]+') as words from documents)
