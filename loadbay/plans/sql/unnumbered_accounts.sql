-- The staged accounts without their id, whose order is free.
-- uses: site_accounts, eligible_shipments
SELECT DISTINCT account.* EXCLUDE (fs_customer_billto_key)
FROM site_accounts AS account
JOIN eligible_shipments AS shipment
    ON shipment.fs_customer_billto_key = account.fs_customer_billto_key
