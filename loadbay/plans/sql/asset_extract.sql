-- uses: decoded_shipments, eligible_shipments, keyed_jobs, history_line_tags
SELECT * REPLACE (ship_date::DATE AS ship_date)
FROM (
    SELECT replace(COLUMNS(*)::VARCHAR, '"', '""')
    FROM (
        SELECT fs_serial_number AS serial_number,
               ship_date,
               'ASSET_ACCOUNT' AS account_id,
               code_string, sales_office_number, sales_rep_number,
               fs_model AS equipment_model,
               dep_equipment_description AS equipment_description,
               dep_equipment_description AS asset_name,
               dep_equipment_product_line AS equipment_product_line,
               dep_equipment_product_family AS equipment_product_family,
               doi_go_line_number AS go_line_number,
               so_line_number,
               so_number AS order_warehouse_id,
               fs_quantity AS quantity,
               dep_equipment_product_key AS equipment_key,
               COLUMNS('^fs_((?:shipments|product|code_string|sales_channel_.*)_key)') AS '\1',
               COLUMNS('^fs_(customer_.*_key)') AS '\1',
               fs_fact_source AS source_system,
               COLUMNS('^dcb_(customer_name|address_line.|city|county|.*_code)') AS 'shipto_\1',
               replace(job_key, '"', '') AS job_address_warehouse_id,
               trim(COLUMNS('^dj_(owner_(?:contact|phone))'), ' ') AS '\1',
               trim(dj_owner_name, ' ') AS owner_name,
               dj_general_contractor_name AS general_contractor_name,
               so_number,
               tag
        FROM decoded_shipments
        SEMI JOIN eligible_shipments USING (fs_shipments_key)
        LEFT JOIN order_info ON doi_order_info_key = fs_order_info_key
        LEFT JOIN history_line_tags ON order_info_key = fs_order_info_key
        LEFT JOIN equipment ON dep_equipment_product_key = fs_product_key
        LEFT JOIN customer_sites ON dcb_site_key = fs_customer_shipto_key
        LEFT JOIN keyed_jobs ON dj_job_key = fs_job_key
    )
)
