SELECT reference_name,
       CASE WHEN used.key IS NULL THEN 'null_key'
            WHEN known.key IS NULL THEN 'missing'
            WHEN used.key = -1 THEN 'unknown'
            WHEN flag IS DISTINCT FROM 1 THEN 'stale'
            ELSE 'ok' END AS status,
       count(DISTINCT fs_shipments_key) AS shipment_count,
       count(DISTINCT used.key) AS key_count
FROM shipments UNPIVOT INCLUDE NULLS (key FOR reference_name IN (
    fs_order_info_key, fs_customer_billto_key, fs_customer_shipto_key, fs_job_key, fs_product_key,
    fs_code_string_key, fs_shipdate_key, fs_sales_channel_office_key, fs_sales_channel_personnel_key
)) AS used
LEFT JOIN (
    SELECT 'fs_order_info_key' AS name, doi_order_info_key AS key, 1 AS flag FROM order_info
    UNION ALL SELECT 'fs_customer_billto_key', dcb_site_key, dcb_current_row FROM customer_sites
    UNION ALL SELECT 'fs_customer_shipto_key', dcb_site_key, dcb_current_row FROM customer_sites
    UNION ALL SELECT 'fs_job_key', dj_job_key, dj_current_row FROM job_sites
    UNION ALL SELECT 'fs_product_key', dep_equipment_product_key, 1 FROM equipment
    UNION ALL
    SELECT CASE lk_kind WHEN 'code_string' THEN 'fs_code_string_key'
                        WHEN 'date' THEN 'fs_shipdate_key'
                        WHEN 'office' THEN 'fs_sales_channel_office_key'
                        WHEN 'rep' THEN 'fs_sales_channel_personnel_key' END,
           lk_key, 1
    FROM lookups
) AS known ON known.name = reference_name AND known.key = used.key
GROUP BY ALL
