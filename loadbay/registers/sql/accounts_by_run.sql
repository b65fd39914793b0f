-- The account rows that each daily run of June 2024 staged.
-- uses: shipments_by_run, site_accounts
SELECT DISTINCT warehouse_id, name, phone, phone2, email, source_system, run_date
FROM shipments_by_run
JOIN site_accounts USING (fs_customer_billto_key)
