-- uses: decoded_shipments
SELECT fs_shipments_key, fs_etl_load_date::DATE AS load_day, ship_date,
       fs_serial_number, fs_model, fs_quantity, fs_equipment, fs_returned,
       code_string, sales_office_number, sales_rep_number,
       doi_sales_order_number, doi_sales_order_line_number, doi_end_use,
       dep_equipment_description, dep_equipment_product_family,
       dj_owner_name, dj_job_city,
       billto.dcb_customer_number AS billto_customer_number,
       billto.dcb_customer_name AS billto_customer_name,
       shipto.dcb_customer_name AS shipto_customer_name,
       shipto.dcb_city AS shipto_city
FROM decoded_shipments
LEFT JOIN order_info ON doi_order_info_key = fs_order_info_key
LEFT JOIN equipment ON dep_equipment_product_key = fs_product_key
LEFT JOIN job_sites ON dj_job_key = fs_job_key
LEFT JOIN customer_sites AS billto ON billto.dcb_site_key = fs_customer_billto_key
LEFT JOIN customer_sites AS shipto ON shipto.dcb_site_key = fs_customer_shipto_key
