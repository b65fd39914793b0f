-- The rows of the market model, without its predictions.
SELECT doi_sales_order_number AS so_number,
       nullif(nullif(doi_end_use, ''), 'Unknown') AS known_market,
       CASE WHEN known_market IS NULL THEN 'unlabelled'
            WHEN doi_order_info_key % 5 = 0 THEN 'test'
            ELSE 'train' END AS split
FROM order_info
WHERE doi_sales_order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doi_sales_order_number ORDER BY doi_order_info_key) = 1
