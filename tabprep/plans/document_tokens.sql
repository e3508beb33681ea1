-- Digit tokens and other tokens of each document, in order.
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(COALESCE(text, ''), '[\s\pZ\x{0085}]+'), lambda x: x <> '') AS toks
           FROM documents)
SELECT doc_id, list_filter(toks, lambda x: regexp_full_match(x, '[0-9]+')) AS digits,
       list_filter(toks, lambda x: NOT regexp_full_match(x, '[0-9]+')) AS words
FROM t
