-- The words of each document that lie in a window of ten words of a benchmark item.
WITH texts AS (
    SELECT doc_id, item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), runs AS (
    SELECT doc_id, item, n, place,
           list(word) OVER (
               PARTITION BY doc_id, item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
           ) AS run
    FROM (
        SELECT doc_id, item, len(words) AS n, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT item, run FROM runs WHERE item IS NOT NULL AND len(run) = least(n, 10)
), hits AS (
    SELECT d.doc_id, w.item, unnest(range(d.place, d.place + len(w.run))) AS place
    FROM (
        SELECT doc_id, place, run[1:width] AS run
        FROM runs, (SELECT DISTINCT len(run) AS width FROM windows)
    ) d
    JOIN windows w USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
