SELECT days::INTEGER AS lookback_days,
       count(DISTINCT fs_shipments_key) AS asset_count,
       count(DISTINCT doi_sales_order_number) AS order_count,
       count(DISTINCT dcb_customer_number) AS account_count
FROM range(1, 41) AS lookbacks(days)
LEFT JOIN (SELECT * FROM shipments WHERE fs_equipment = 1 AND fs_returned = 0)
    ON fs_etl_load_date > TIMESTAMP '2024-06-30' - to_days(days::INTEGER)
LEFT JOIN order_info ON doi_order_info_key = fs_order_info_key
LEFT JOIN customer_sites ON dcb_site_key = fs_customer_billto_key AND dcb_current_row = 1
GROUP BY ALL
