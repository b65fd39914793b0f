-- Every similar pair, found by comparing all addresses that share a trigram.
WITH grams AS (
    SELECT id, unnest(tokens) AS gram, length(tokens) AS size
    FROM (
        SELECT min(dj_job_key) AS id,
               list_distinct([text[n:n + 2] FOR n IN range(1, length(text) - 1)]) AS tokens
        FROM (
            SELECT dj_job_key,
                   lower(regexp_replace(
                       concat(dj_job_address_line1, dj_job_city, dj_job_postal_code),
                       '[^A-Za-z0-9]', '', 'g'
                   )) AS text
            FROM job_sites
            WHERE dj_current_row = 1 AND dj_job_address_line1 IS NOT NULL
        )
        GROUP BY text
    )
)
SELECT a.id AS job_key_a, b.id AS job_key_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a
JOIN grams AS b ON b.gram = a.gram AND b.id > a.id
GROUP BY a.id, b.id, a.size, b.size
HAVING similarity >= 0.7
