SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (value = 'Unknown') AS unknown_count,
       count(*) FILTER (prefix(value, ' ') OR suffix(value, ' ')) AS padded_count,
       count(*) FILTER (contains(value, '"')) AS quote_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length
FROM (
    SELECT 'shipments' AS table_name, column_name, value
    FROM shipments UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (fs_serial_number, fs_model, fs_fact_source)
    )
    UNION ALL
    SELECT 'order_info', column_name, value
    FROM order_info UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (* EXCLUDE (doi_order_info_key))
    )
    UNION ALL
    SELECT 'customer_sites', column_name, value
    FROM customer_sites UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (
            * EXCLUDE (dcb_site_key, dcb_current_row, dcb_address_key, dcb_is_primary_billto)
        )
    )
    UNION ALL
    SELECT 'job_sites', column_name, value
    FROM job_sites UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (* EXCLUDE (dj_job_key, dj_current_row))
    )
)
GROUP BY ALL
