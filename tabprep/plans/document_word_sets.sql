-- Sorted common, all and only-first words of each document and the next one by id.
WITH w AS (SELECT doc_id, list_sort(list_distinct(list_filter(regexp_split_to_array(lower(COALESCE(text, '')), '[\s\pZ\x{0085}]+'), lambda x: x <> ''))) AS ws
           FROM documents),
p AS (SELECT doc_id AS doc_id_a, lead(doc_id) OVER (ORDER BY doc_id) AS doc_id_b FROM documents)
SELECT p.doc_id_a, p.doc_id_b, list_sort(list_intersect(a.ws, b.ws)) AS common,
       list_sort(list_distinct(list_concat(a.ws, b.ws))) AS all_words,
       list_sort(list_filter(a.ws, lambda x: NOT list_contains(b.ws, x))) AS only_a
FROM p JOIN w a ON a.doc_id = p.doc_id_a JOIN w b ON b.doc_id = p.doc_id_b
WHERE p.doc_id_b IS NOT NULL
