SELECT customer_number,
       arg_min(dcb_site_key, place) AS best_site_key,
       coalesce(arg_min(name, place) FILTER (name NOT IN ('', 'Unknown')), customer_number) AS name,
       arg_min(phone, place) FILTER (phone NOT IN ('', 'Unknown')) AS phone,
       arg_min(email, place) FILTER (email NOT IN ('', 'Unknown')) AS email,
       count(*) AS site_rows,
       sum(billed)::BIGINT AS shipment_count
FROM (
    SELECT dcb_customer_number AS customer_number, dcb_site_key, billed,
           trim(dcb_customer_name, ' ') AS name,
           trim(dcb_phone, ' ') AS phone,
           trim(dcb_email, ' ') AS email,
           row_number() OVER (
               PARTITION BY dcb_customer_number
               ORDER BY dcb_current_row IS DISTINCT FROM 1,
                        dcb_is_primary_billto IS DISTINCT FROM 1,
                        billed DESC,
                        dcb_site_key DESC
           ) AS place
    FROM (
        SELECT customer_sites.*, count(DISTINCT fs_shipments_key) AS billed
        FROM customer_sites
        LEFT JOIN shipments ON fs_customer_billto_key = dcb_site_key
        WHERE dcb_customer_number IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY customer_number
