SELECT fs_shipments_key,
       stale.dcb_site_key AS stale_site_key,
       stale.dcb_address_key AS address_key,
       newer.dcb_site_key AS current_site_key,
       newer.dcb_customer_number AS customer_number,
       newer.dcb_customer_name AS customer_name
FROM shipments
JOIN customer_sites AS stale ON stale.dcb_site_key = fs_customer_billto_key
LEFT JOIN customer_sites AS newer
    ON newer.dcb_address_key = stale.dcb_address_key AND newer.dcb_current_row = 1
WHERE stale.dcb_current_row IS DISTINCT FROM 1
QUALIFY row_number() OVER (PARTITION BY fs_shipments_key ORDER BY newer.dcb_site_key DESC) = 1
