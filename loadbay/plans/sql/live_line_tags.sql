SELECT DISTINCT doi_order_info_key AS order_info_key,
       doi_sales_order_number AS so_number,
       doi_sales_order_line_number AS so_line_number,
       sol_line_tag AS tag
FROM order_info
LEFT JOIN (SELECT * FROM live_headers WHERE soh_active_record = 1)
    ON soh_order_number::VARCHAR = doi_sales_order_number
LEFT JOIN (SELECT * FROM live_lines WHERE sol_active_record = 1 AND sol_order_quantity_uom = 'EA')
    ON sol_source_header_id = soh_source_header_id
    AND sol_line_number::VARCHAR = doi_sales_order_line_number
