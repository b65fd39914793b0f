-- uses: eligible_shipments, keyed_jobs
WITH jobs AS (
    SELECT *, replace(job_key, '"', '""') AS warehouse_id
    FROM keyed_jobs
    SEMI JOIN eligible_shipments ON fs_job_key = dj_job_key
    WHERE dj_current_row = 1 AND job_key IS NOT NULL
), roles AS (
    SELECT warehouse_id, dj_job_key, 'owner' AS role, trim(dj_owner_name, ' ') AS name,
           trim(dj_owner_phone, ' ') AS phone, trim(dj_owner_postal_code, ' ') AS postal_code
    FROM jobs
    UNION ALL
    SELECT warehouse_id, dj_job_key, 'contractor', trim(dj_general_contractor_name, ' '),
           trim(dj_general_contractor_phone, ' '), trim(dj_general_contractor_postal_code, ' ')
    FROM jobs
), mentions AS (
    SELECT *,
           'P-' || sha256(
               length(lower(name)) || ':' || lower(name) || ':' || lower(coalesce(postal_code, ''))
           ) AS party_key
    FROM roles
    WHERE name NOT IN ('', 'Unknown')
)
SELECT DISTINCT warehouse_id, role, party_key,
       first(name) OVER latest AS account_name,
       first(phone) OVER latest AS phone,
       first(postal_code) OVER latest AS postal_code,
       party_key = first(party_key) OVER (PARTITION BY warehouse_id, role ORDER BY dj_job_key DESC)
           AS is_primary,
       count(DISTINCT warehouse_id) OVER (PARTITION BY party_key) AS address_count
FROM mentions
WINDOW latest AS (PARTITION BY party_key ORDER BY dj_job_key DESC, role DESC)
