-- uses: external_keys
SELECT link_name, missing_key, count(*) AS row_count
FROM (
    SELECT 'channel_parent', dc_parent_id_no, 'channel_accounts' FROM channel_accounts
    UNION ALL SELECT 'address_channel', dc_id_no, 'channel_accounts' FROM channel_addresses
    UNION ALL SELECT 'contact_channel', dc_id_no, 'channel_accounts' FROM channel_contacts
    UNION ALL SELECT 'order_office', sales_office_number, 'channel_accounts' FROM stage_orders
    UNION ALL SELECT 'order_rep', sales_rep_key, 'channel_contacts' FROM stage_orders
    UNION ALL
    SELECT 'address_account', entity_warehouse_key, 'stage_accounts' FROM unnumbered_addresses
    UNION ALL SELECT 'asset_product', product_key, 'stage_products' FROM stage_assets
) AS links(link_name, missing_key, target)
ANTI JOIN external_keys ON table_name = target AND external_key = missing_key
WHERE missing_key <> ''
GROUP BY ALL
