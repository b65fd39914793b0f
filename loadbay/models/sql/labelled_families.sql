-- The rows of the family model, without its predictions.
SELECT DISTINCT fs_shipments_key,
       nullif(nullif(dep_equipment_product_family, ''), 'Unknown') AS known_family,
       CASE WHEN known_family IS NULL THEN 'unlabelled'
            WHEN fs_product_key % 5 = 0 THEN 'test'
            ELSE 'train' END AS split
FROM shipments
LEFT JOIN equipment ON dep_equipment_product_key = fs_product_key
