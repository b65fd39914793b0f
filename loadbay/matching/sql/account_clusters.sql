-- uses: site_contact_points
WITH RECURSIVE held AS (
    SELECT DISTINCT dcb_customer_number AS holder, point
    FROM site_contact_points
    QUALIFY count(DISTINCT dcb_customer_number) OVER (PARTITION BY point) <= 10
), reached(customer_number, other) AS (
    SELECT dcb_customer_number, dcb_customer_number
    FROM customer_sites
    WHERE dcb_customer_number <> 'Unknown'
    UNION
    SELECT customer_number, far.holder
    FROM reached
    JOIN held AS near ON near.holder = other
    JOIN held AS far ON far.point = near.point
)
SELECT customer_number, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
