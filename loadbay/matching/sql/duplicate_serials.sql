SELECT fs_shipments_key, serial_number,
       lag(fs_shipments_key) OVER history AS previous_shipments_key,
       coalesce(lag(fs_customer_billto_key) OVER history = fs_customer_billto_key, false)
           AS same_billto
FROM (
    SELECT DISTINCT *, upper(replace(trim(fs_serial_number, ' '), 'ß', 'SS')) AS serial_number
    FROM shipments
)
WHERE fs_equipment = 1 AND fs_returned IN (0, 1) AND fs_etl_load_date IS NOT NULL
  AND serial_number NOT IN ('', 'UNKNOWN')
WINDOW history AS (PARTITION BY serial_number ORDER BY fs_etl_load_date, fs_shipments_key)
QUALIFY fs_returned = 0 AND lag(fs_returned) OVER history = 0
