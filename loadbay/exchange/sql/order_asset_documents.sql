-- uses: stage_assets
SELECT order_warehouse_id,
       count(*) AS asset_count,
       min(ship_date) AS first_ship_date,
       max(ship_date) AS last_ship_date,
       list_sort([number FOR number IN list(serial_number) IF number IS NOT NULL])
           AS serial_numbers,
       list_sort(list_distinct(list(tag))) AS tags
FROM stage_assets
WHERE order_warehouse_id IS NOT NULL
GROUP BY ALL
