-- uses: external_keys
SELECT name AS table_name,
       DATE '2024-06-30' AS run_date,
       count(keys.table_name) AS row_count,
       count(DISTINCT external_key) AS key_count,
       'ok' AS status
FROM unnest([
    'channel_accounts', 'channel_addresses', 'channel_contacts', 'stage_accounts',
    'stage_addresses', 'stage_orders', 'stage_products', 'stage_assets'
]) AS deliverables(name)
LEFT JOIN external_keys AS keys ON keys.table_name = name
GROUP BY name
