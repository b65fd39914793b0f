-- uses: eligible_shipments, source_codes
SELECT DISTINCT replace(COLUMNS(*), '"', '""')
FROM (
    SELECT dcb_address_key::VARCHAR AS address_key,
           dcb_address_key::VARCHAR AS warehouse_id,
           coalesce(code, '0') AS source_system,
           COLUMNS('dcb_address_line(\d)') AS 'address_\1',
           COLUMNS('dcb_(postal_code|city|county)') AS '\1',
           dcb_state_province_code AS state,
           dcb_country_code AS country,
           dcb_customer_number AS customer_number,
           left(dcb_customer_number, 30) AS entity_warehouse_key,
           dcb_is_primary_billto::VARCHAR AS is_primary_bill_to,
           '0' AS equipment_address
    FROM customer_sites
    JOIN eligible_shipments ON fs_customer_billto_key = dcb_site_key
    LEFT JOIN source_codes ON system_name = dcb_source_orig
    WHERE dcb_current_row = 1
)
