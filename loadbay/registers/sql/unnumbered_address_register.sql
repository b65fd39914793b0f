-- The address register without its id, whose order within a load is free.
-- uses: shipments_by_run, keyed_jobs
SELECT warehouse_id, equipment_address, min(run_date) AS first_run
FROM (
    SELECT dcb_address_key::VARCHAR AS warehouse_id, '0' AS equipment_address, run_date
    FROM shipments_by_run
    JOIN customer_sites ON dcb_site_key = fs_customer_billto_key AND dcb_current_row = 1
    UNION ALL
    SELECT replace(job_key, '"', '""'), '1', run_date
    FROM shipments_by_run
    JOIN keyed_jobs ON dj_job_key = fs_job_key AND dj_current_row = 1
)
WHERE day(run_date) IN (16, 23, 30) AND warehouse_id IS NOT NULL
GROUP BY ALL
