-- uses: unnumbered_accounts
SELECT * EXCLUDE (failed), failed = '' AS accepted, nullif(failed, '') AS reasons
FROM (
    SELECT warehouse_id, name, phone, phone2, email, source_system,
           concat_ws(
               ';',
               if(coalesce(trim(warehouse_id, ' '), '') = '', 'no_key', NULL),
               if(warehouse_id = 'Unknown', 'unknown_member', NULL),
               if(length(rtrim(warehouse_id, ' ')) > 244, 'key_too_long', NULL),
               if(count(warehouse_id) OVER (PARTITION BY warehouse_id) > 1, 'repeated_key', NULL),
               if(coalesce(trim(name, ' '), '') = '', 'no_name', NULL)
           ) AS failed
    FROM unnumbered_accounts
)
