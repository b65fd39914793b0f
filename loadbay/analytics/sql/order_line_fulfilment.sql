SELECT order_number, line_number,
       CASE WHEN warehouse_lines = 0 THEN 'not_in_warehouse'
            WHEN shipment_count = 0 THEN 'unshipped'
            WHEN return_count >= shipment_count THEN 'returned'
            ELSE 'shipped' END AS status,
       shipment_count, return_count, entry_date,
       if(shipment_count = 0, DATE '2024-06-30' - entry_date, NULL)::INTEGER AS days_waiting
FROM (
    SELECT soh_order_number AS order_number,
           sol_line_number AS line_number,
           count(doi_order_info_key) AS warehouse_lines,
           count(DISTINCT fs_shipments_key) FILTER (fs_returned = 0) AS shipment_count,
           count(DISTINCT fs_shipments_key) FILTER (fs_returned = 1) AS return_count
    FROM live_lines
    JOIN live_headers ON soh_source_header_id = sol_source_header_id
    LEFT JOIN order_info ON doi_sales_order_number = soh_order_number::VARCHAR
                        AND doi_sales_order_line_number = sol_line_number::VARCHAR
    LEFT JOIN shipments ON fs_order_info_key = doi_order_info_key
    WHERE sol_active_record = 1 AND soh_active_record = 1 AND sol_order_quantity_uom = 'EA'
      AND sol_line_number IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT soh_order_number AS order_number, min(soh_entered_date::DATE) AS entry_date
    FROM live_headers
    WHERE soh_active_record = 1
    GROUP BY ALL
) USING (order_number)
