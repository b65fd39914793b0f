-- The staged addresses without their id, whose order is free.
-- uses: billto_addresses, job_addresses
SELECT *,
       NULL::VARCHAR AS owner_account_name,
       NULL::VARCHAR AS job_owner_key,
       NULL::VARCHAR AS job_contractor_owner_key
FROM (SELECT * FROM billto_addresses UNION ALL BY NAME SELECT * FROM job_addresses)
