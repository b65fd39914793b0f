-- uses: decoded_shipments, eligible_shipments, keyed_jobs
SELECT * REPLACE (
    if(sales_office_number = 'Unknown', '', sales_office_number) AS sales_office_number,
    if(prefix(sales_rep_key, '0-') OR suffix(sales_rep_key, 'Unknown'), '', sales_rep_key)
        AS sales_rep_key
)
FROM (
    SELECT DISTINCT doi_go_number AS go_number,
           doi_sales_order_number AS so_number,
           doi_job_name AS job_name,
           doi_end_use AS vertical_market,
           trim(COLUMNS('dj_(owner_(?:name|phone))'), ' ') AS '\1',
           trim(COLUMNS('dj_(owner_(?:contact|address.*|city|.*_code))'), ' ') AS '\1',
           trim(COLUMNS('dj_(general_contractor_.*)'), ' ') AS '\1',
           billto.dcb_customer_number AS billto_cust_warehouse_id,
           shipto.dcb_customer_number AS shipto_cust_warehouse_id,
           sales_office_number,
           shipment.sales_rep_number || '-' || sales_rep_office AS sales_rep_key,
           shipment.sales_rep_number::VARCHAR AS sales_rep_number,
           doi_order_info_key AS order_info_key,
           billto.dcb_address_key::VARCHAR AS billto_addr_warehouse_id,
           shipto.dcb_address_key::VARCHAR AS shipto_addr_warehouse_id,
           job_key AS job_addr_warehouse_id
    FROM decoded_shipments AS shipment
    SEMI JOIN eligible_shipments USING (fs_shipments_key)
    JOIN order_info ON doi_order_info_key = fs_order_info_key
    LEFT JOIN keyed_jobs ON dj_job_key = fs_job_key AND dj_current_row = 1
    LEFT JOIN customer_sites AS billto
        ON billto.dcb_site_key = fs_customer_billto_key AND billto.dcb_current_row = 1
    LEFT JOIN customer_sites AS shipto
        ON shipto.dcb_site_key = fs_customer_shipto_key AND shipto.dcb_current_row = 1
)
