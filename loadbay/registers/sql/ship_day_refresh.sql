-- uses: decoded_shipments
SELECT ship_date, fs_product_key,
       count(*) AS shipment_count,
       coalesce(sum(fs_quantity), 0)::BIGINT AS quantity,
       max(fs_etl_load_date) AS last_load_time
FROM decoded_shipments
WHERE fs_equipment = 1 AND fs_returned = 0 AND fs_etl_load_date IS NOT NULL
GROUP BY ALL
