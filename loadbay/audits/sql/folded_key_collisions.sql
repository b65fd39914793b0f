-- uses: external_keys
SELECT table_name, external_key,
       min(external_key) OVER alike AS first_spelling,
       count(*) OVER alike AS spelling_count,
       count(*) AS row_count
FROM external_keys
WHERE external_key IS NOT NULL
GROUP BY table_name, external_key
WINDOW alike AS (PARTITION BY table_name, lower(rtrim(external_key, ' ')))
QUALIFY spelling_count > 1
