-- Every extracted line with every pair of headers. The account reference is not escaped.
-- uses: order_extract, unnumbered_accounts, unnumbered_addresses
SELECT * REPLACE (replace(billto_cust_warehouse_id, '""', '"') AS billto_cust_warehouse_id)
FROM (
    SELECT DISTINCT replace(COLUMNS(*)::VARCHAR, '"', '""')
    FROM (
        SELECT go_number, so_number, job_name, vertical_market,
               so_number AS warehouse_id,
               COLUMNS('^(owner|general_contractor)_'),
               account_key AS billto_cust_warehouse_id,
               billing_key AS billto_addr_warehouse_id,
               installation_key AS job_addr_warehouse_id,
               coalesce(soh_cust_po_number, soh_customer_po_number) AS customer_po,
               coalesce(soh_rep_po, soh_sales_office_po_number) AS rep_po,
               coalesce(live.soh_job_number, history.soh_job_number) AS job_number,
               soh_header_key AS history_header_key,
               soh_orig_system_header_id AS history_orig_header_id,
               coalesce(soh_entered_date, soh_order_entry_date)::DATE AS order_entry_date,
               COLUMNS('^sales_'),
               if(soh_header_key IS NULL, '2', '1') AS source_system
        FROM order_extract AS line
        LEFT JOIN (SELECT warehouse_id AS account_key FROM unnumbered_accounts)
            ON account_key = line.billto_cust_warehouse_id
        LEFT JOIN (SELECT warehouse_id AS billing_key FROM unnumbered_addresses)
            ON billing_key = line.billto_addr_warehouse_id
        LEFT JOIN (SELECT warehouse_id AS installation_key FROM unnumbered_addresses)
            ON installation_key = line.job_addr_warehouse_id
        LEFT JOIN live_headers AS live
            ON soh_order_number::VARCHAR = so_number AND soh_active_record = 1
        LEFT JOIN history_headers AS history ON soh_sales_order_number = so_number
    )
)
