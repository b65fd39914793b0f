-- uses: channel_contacts
SELECT email, warehouse_id,
       count(*) OVER (PARTITION BY email) AS contact_count,
       is_active,
       first(warehouse_id) OVER (PARTITION BY email ORDER BY is_active DESC, warehouse_id)
           AS kept_warehouse_id
FROM (
    SELECT lower(trim(per_email, ' ')) AS email, warehouse_id,
           bool_or(status = 'Active') AS is_active
    FROM channel_contacts
    WHERE warehouse_id IS NOT NULL AND contains(per_email, '@')
    GROUP BY ALL
)
QUALIFY contact_count > 1
