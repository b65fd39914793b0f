-- uses: asset_extract, live_line_tags, stage_orders, unnumbered_addresses
SELECT * EXCLUDE (candidate), max(candidate) AS tag
FROM (
    SELECT asset.* EXCLUDE (customer_billto_key, customer_shipto_key, tag) REPLACE (
               order_key AS order_warehouse_id,
               address_key AS job_address_warehouse_id,
               replace(equipment_key, '-1', '') AS equipment_key,
               replace(product_key, '-1', '') AS product_key,
               coalesce(source_system, '2') AS source_system,
               if(sales_office_number = 'Unknown', '', sales_office_number) AS sales_office_number
           ),
           coalesce(replace(live.tag, '"', '""'), asset.tag) AS candidate
    FROM asset_extract AS asset
    JOIN shipments ON fs_shipments_key::VARCHAR = shipments_key
    LEFT JOIN live_line_tags AS live ON order_info_key = fs_order_info_key
    LEFT JOIN (SELECT DISTINCT warehouse_id AS order_key FROM stage_orders)
        ON order_key = asset.order_warehouse_id
    LEFT JOIN (SELECT DISTINCT warehouse_id AS address_key FROM unnumbered_addresses)
        ON address_key = asset.job_address_warehouse_id
)
GROUP BY ALL
