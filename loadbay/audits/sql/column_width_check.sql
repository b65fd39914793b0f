-- uses: channel_accounts, unnumbered_accounts, unnumbered_addresses
SELECT table_name, column_name, value,
       length(rtrim(value, ' '))::INTEGER AS value_length,
       max_length,
       count(*) AS row_count
FROM (
    SELECT 'channel_accounts', 'dc_parent_id_no', dc_parent_id_no, 10 FROM channel_accounts
    UNION ALL SELECT 'stage_accounts', 'warehouse_id', warehouse_id, 244 FROM unnumbered_accounts
    UNION ALL SELECT 'stage_addresses', 'address_key', address_key, 32 FROM unnumbered_addresses
    UNION ALL SELECT 'stage_addresses', 'warehouse_id', warehouse_id, 255 FROM unnumbered_addresses
) AS staged(table_name, column_name, value, max_length)
WHERE value_length > max_length
GROUP BY ALL
