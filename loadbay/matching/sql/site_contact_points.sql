-- The usable phones and mailboxes of the sites that have a real customer number.
SELECT DISTINCT dcb_site_key, dcb_customer_number, dcb_current_row, point
FROM (
    SELECT *, regexp_replace(unnest([dcb_phone, dcb_phone2]), '[^0-9]', '', 'g') AS point
    FROM customer_sites
    UNION ALL
    SELECT *, lower(trim(dcb_email, ' ')) FROM customer_sites WHERE contains(dcb_email, '@')
)
WHERE dcb_customer_number <> 'Unknown'
  AND (contains(point, '@') OR (length(point) >= 7 AND point <> repeat(point[1], length(point))))
