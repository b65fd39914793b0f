-- The rows of every value of the five references, of which the dominant ones are estimated.
SELECT column_name, key_value, count(*) AS exact_rows
FROM shipments UNPIVOT (key_value FOR column_name IN (
    fs_order_info_key, fs_customer_billto_key, fs_customer_shipto_key, fs_job_key, fs_product_key
))
GROUP BY ALL
