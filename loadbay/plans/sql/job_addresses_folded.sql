-- uses: job_addresses
SELECT * EXCLUDE (spelling), count(*) AS variant_count, min(spelling) AS kept_warehouse_id
FROM (
    SELECT lower(rtrim(COLUMNS(* EXCLUDE (equipment_address)), ' ')),
           job_addresses.warehouse_id AS spelling
    FROM job_addresses
)
GROUP BY ALL
