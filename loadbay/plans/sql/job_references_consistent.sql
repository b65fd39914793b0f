-- uses: eligible_shipments, keyed_jobs, job_addresses
SELECT DISTINCT fs_shipments_key,
       job_key,
       doubled.warehouse_id AS consistent_reference,
       unchanged.warehouse_id AS raw_reference,
       stripped.warehouse_id AS stripped_reference
FROM eligible_shipments
LEFT JOIN keyed_jobs ON dj_job_key = fs_job_key
LEFT JOIN job_addresses AS doubled ON doubled.warehouse_id = replace(job_key, '"', '""')
LEFT JOIN job_addresses AS unchanged ON unchanged.warehouse_id = job_key
LEFT JOIN job_addresses AS stripped ON stripped.warehouse_id = replace(job_key, '"', '')
