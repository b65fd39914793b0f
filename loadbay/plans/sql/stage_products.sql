SELECT dep_equipment_description AS name,
       dep_equipment_model AS product_code,
       COLUMNS('dep_equipment_(product_(?:family|line|class)|business_unit|pcl_.*)') AS '\1',
       COLUMNS('dep_(.*active_date)') AS '\1',
       dep_equipment_product_key AS warehouse_id
FROM equipment
WHERE dep_equipment_product_key IN (
    SELECT fs_product_key FROM shipments WHERE fs_etl_load_date > TIMESTAMP '2024-06-20'
)
