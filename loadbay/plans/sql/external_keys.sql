-- The external key of every row of the eight deliverables.
-- uses: channel_accounts, channel_addresses, channel_contacts, unnumbered_accounts
-- uses: unnumbered_addresses, stage_orders, stage_products, stage_assets
SELECT 'channel_accounts' AS table_name, dc_id_no AS external_key FROM channel_accounts
UNION ALL SELECT 'channel_addresses', warehouse_id FROM channel_addresses
UNION ALL SELECT 'channel_contacts', warehouse_id FROM channel_contacts
UNION ALL SELECT 'stage_accounts', warehouse_id FROM unnumbered_accounts
UNION ALL SELECT 'stage_addresses', warehouse_id FROM unnumbered_addresses
UNION ALL SELECT 'stage_orders', warehouse_id FROM stage_orders
UNION ALL SELECT 'stage_products', warehouse_id::VARCHAR FROM stage_products
UNION ALL SELECT 'stage_assets', shipments_key FROM stage_assets
