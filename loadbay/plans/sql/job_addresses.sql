-- DuckDB upper-cases one character at a time, so the sharp s is spelled out first.
-- uses: eligible_shipments, keyed_jobs, source_codes
SELECT DISTINCT replace(COLUMNS(*), '"', '""')
FROM (
    SELECT job_key AS warehouse_id,
           coalesce(code, '0') AS source_system,
           capitals[1] AS address_1,
           capitals[2] AS address_2,
           capitals[7] AS postal_code,
           capitals[3] AS city,
           capitals[4] AS county,
           capitals[5] AS state,
           capitals[6] AS country,
           '1' AS equipment_address
    FROM (SELECT *, [upper(replace(part, 'ß', 'SS')) FOR part IN parts] AS capitals FROM keyed_jobs)
    JOIN eligible_shipments ON fs_job_key = dj_job_key
    LEFT JOIN source_codes ON system_name = dj_source
    WHERE dj_current_row = 1
)
