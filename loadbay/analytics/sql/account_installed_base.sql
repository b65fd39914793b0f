WITH moves AS (
    SELECT dcb_customer_number AS customer_number, fs_returned, fs_quantity,
           doi_sales_order_number AS so_number, dep_equipment_product_family AS product_family
    FROM (SELECT DISTINCT * FROM shipments WHERE fs_equipment = 1 AND fs_returned IN (0, 1))
    JOIN customer_sites ON dcb_site_key = fs_customer_billto_key
    LEFT JOIN order_info ON doi_order_info_key = fs_order_info_key
    LEFT JOIN equipment ON dep_equipment_product_key = fs_product_key
    WHERE dcb_customer_number IS NOT NULL
)
SELECT *
FROM (
    SELECT customer_number,
           count(*) FILTER (fs_returned = 0) AS asset_count,
           count(*) FILTER (fs_returned = 1) AS return_count,
           coalesce(sum(fs_quantity) FILTER (fs_returned = 0), 0)::BIGINT AS quantity,
           count(DISTINCT so_number) FILTER (fs_returned = 0) AS order_count
    FROM moves
    GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_number,
           string_agg(product_family, ';' ORDER BY product_family) AS families,
           first(product_family ORDER BY shipped DESC, product_family) AS top_family
    FROM (
        SELECT customer_number, product_family, count(*) AS shipped
        FROM moves
        WHERE fs_returned = 0 AND product_family IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (customer_number)
