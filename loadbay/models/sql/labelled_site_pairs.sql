-- The rows of the account match model, without its scores.
-- uses: site_contact_points
WITH held AS (
    SELECT *
    FROM site_contact_points
    WHERE dcb_current_row = 1
    QUALIFY count(*) OVER (PARTITION BY point) <= 25
)
SELECT DISTINCT a.dcb_site_key AS site_key_a,
       b.dcb_site_key AS site_key_b,
       a.dcb_customer_number = b.dcb_customer_number AS same_customer,
       if(a.dcb_site_key % 5 = 0, 'test', 'train') AS split
FROM held AS a
JOIN held AS b ON b.point = a.point AND b.dcb_site_key > a.dcb_site_key
