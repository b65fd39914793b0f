-- The account that each current customer site stands for.
-- uses: source_codes
SELECT dcb_site_key AS fs_customer_billto_key,
       'RT_ACCOUNT' AS record_type_id,
       if(trim(dcb_customer_name, ' ') = '', dcb_customer_number, trim(dcb_customer_name, ' '))
           AS name,
       dcb_phone AS phone,
       dcb_phone2 AS phone2,
       dcb_email AS email,
       dcb_customer_number AS customer_number,
       coalesce(code, '0') AS source_system,
       dcb_customer_number AS warehouse_id
FROM customer_sites
LEFT JOIN source_codes ON system_name = dcb_source_orig
WHERE dcb_current_row = 1
