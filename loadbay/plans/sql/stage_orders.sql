-- uses: order_enrich
SELECT go_number, so_number, warehouse_id,
       COLUMNS('^(owner|general_contractor)_'),
       customer_po, rep_po, order_entry_date, sales_office_number,
       max(source_system) AS source_system,
       max(COLUMNS('^sales_rep_')),
       max(COLUMNS('^(job_name|billto_)')),
       max(COLUMNS('^(vertical_market|job_number)')),
       max(job_addr_warehouse_id) AS job_addr_warehouse_id
FROM order_enrich
GROUP BY ALL
