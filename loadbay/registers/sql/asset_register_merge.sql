SELECT fs_serial_number, fs_shipments_key, fs_order_info_key, fs_customer_billto_key, fs_job_key,
       fs_product_key, fs_model, fs_etl_load_date
FROM shipments
WHERE fs_equipment = 1 AND fs_returned IN (0, 1) AND fs_etl_load_date IS NOT NULL
  AND fs_serial_number NOT IN ('', 'Unknown')
QUALIFY fs_returned = 0 AND row_number() OVER (
    PARTITION BY fs_serial_number ORDER BY fs_etl_load_date DESC, fs_shipments_key DESC
) = 1
