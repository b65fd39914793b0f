-- uses: daily_run
SELECT table_name, row_count, key_count,
       if(table_name IN ('stage_orders', 'stage_products', 'stage_assets'), 2, 1) AS attempt
FROM daily_run
