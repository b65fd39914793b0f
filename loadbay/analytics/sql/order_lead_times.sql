-- uses: decoded_shipments
SELECT so_number, shipment_count, entry_date, first_ship_date, last_ship_date,
       (first_ship_date - entry_date)::INTEGER AS days_to_first,
       (last_ship_date - entry_date)::INTEGER AS days_to_last
FROM (
    SELECT *,
           coalesce(
               (
                   SELECT min(soh_entered_date)
                   FROM live_headers
                   WHERE soh_active_record = 1 AND soh_order_number::VARCHAR = so_number
               ),
               (
                   SELECT min(soh_order_entry_date)
                   FROM history_headers
                   WHERE soh_sales_order_number = so_number
               )
           )::DATE AS entry_date
    FROM (
        SELECT doi_sales_order_number AS so_number,
               count(*) AS shipment_count,
               min(ship_date) AS first_ship_date,
               max(ship_date) AS last_ship_date
        FROM decoded_shipments
        JOIN order_info ON doi_order_info_key = fs_order_info_key
        WHERE fs_equipment = 1 AND fs_returned = 0 AND doi_sales_order_number IS NOT NULL
        GROUP BY ALL
    )
)
