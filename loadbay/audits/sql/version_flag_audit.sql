SELECT table_name, record_id, line_number,
       count(*) AS version_count,
       count(*) FILTER (flag = 1) AS current_count,
       if(current_count = 0, 'none_current', 'several_current') AS problem
FROM (
    SELECT 'customer_sites', dcb_address_key, NULL::INTEGER, dcb_current_row FROM customer_sites
    UNION ALL
    SELECT 'live_headers', soh_order_number, NULL, soh_active_record
    FROM (SELECT DISTINCT * FROM live_headers)
    UNION ALL
    SELECT 'live_lines', sol_source_header_id, sol_line_number, sol_active_record
    FROM (SELECT DISTINCT * FROM live_lines WHERE sol_line_number IS NOT NULL)
) AS versions(table_name, record_id, line_number, flag)
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id, line_number
HAVING current_count <> 1
