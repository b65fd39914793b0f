-- uses: external_keys
SELECT table_name, external_key,
       CASE WHEN external_key IS NULL THEN 'null'
            WHEN external_key = '' THEN 'empty'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(*) AS row_count
FROM external_keys
GROUP BY table_name, external_key
HAVING problem IS NOT NULL
