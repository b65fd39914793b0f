-- uses: eligible_shipments, keyed_jobs
SELECT DISTINCT fs_shipments_key, link_name, dimension_key,
       CASE WHEN dimension_key IS NULL THEN 'null_key'
            WHEN known.key IS NULL THEN 'missing_row'
            WHEN flag IS DISTINCT FROM 1 THEN 'stale_row'
            WHEN value IS NULL THEN 'null_value'
            WHEN link_name = 'job_address' AND contains(value, '"') THEN 'quote_in_key'
       END AS reason
FROM (
    SELECT fs_shipments_key,
           unnest(['order', 'account', 'billto_address', 'job_address']) AS link_name,
           unnest([fs_order_info_key, fs_customer_billto_key, fs_customer_billto_key, fs_job_key])
               AS dimension_key
    FROM eligible_shipments
)
LEFT JOIN (
    SELECT 'order', doi_order_info_key, 1, doi_sales_order_number FROM order_info
    UNION ALL
    SELECT 'account', dcb_site_key, dcb_current_row, dcb_customer_number FROM customer_sites
    UNION ALL
    SELECT 'billto_address', dcb_site_key, dcb_current_row, dcb_address_key FROM customer_sites
    UNION ALL
    SELECT 'job_address', dj_job_key, dj_current_row, job_key FROM keyed_jobs
) AS known(name, key, flag, value) ON known.name = link_name AND known.key = dimension_key
WHERE reason IS NOT NULL
