-- The counts that the sketches estimate.
SELECT run_date,
       run_date - 9 AS first_day,
       count(DISTINCT fs_customer_billto_key) AS billto_sites,
       count(DISTINCT fs_order_info_key) AS order_lines,
       count(DISTINCT fs_serial_number) AS serial_numbers
FROM (SELECT DATE '2024-06-01' + unnest(range(30))::INTEGER AS run_date)
LEFT JOIN (SELECT * FROM shipments WHERE fs_equipment = 1 AND fs_returned = 0)
    ON fs_etl_load_date::DATE BETWEEN run_date - 9 AND run_date
GROUP BY ALL
