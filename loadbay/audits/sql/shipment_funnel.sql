SELECT fs_etl_load_date::DATE AS load_day,
       CASE WHEN fs_etl_load_date IS NULL THEN 'no_load_time'
            WHEN fs_etl_load_date <= TIMESTAMP '2024-06-20' THEN 'before_window'
            WHEN fs_equipment IS DISTINCT FROM 1 THEN 'not_equipment'
            WHEN fs_returned IS DISTINCT FROM 0 THEN 'returned'
            WHEN doi_order_info_key IS NULL THEN 'asset_only'
            ELSE 'asset_and_order' END AS outcome,
       count(*) AS row_count,
       count(DISTINCT fs_shipments_key) AS shipment_count
FROM shipments
LEFT JOIN order_info ON doi_order_info_key = fs_order_info_key
GROUP BY ALL
