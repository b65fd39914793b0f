SELECT *,
       CASE WHEN 3 * shipment_count < usual_count THEN 'low'
            WHEN shipment_count > 2 * usual_count THEN 'high'
            ELSE 'normal' END AS status
FROM (
    SELECT source_system, load_day,
           count(DISTINCT fs_shipments_key) AS shipment_count,
           median(count(DISTINCT fs_shipments_key)) OVER (
               PARTITION BY source_system ORDER BY load_day
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
           )::BIGINT AS usual_count
    FROM (
        SELECT source_system, DATE '2024-05-25' + unnest(range(37))::INTEGER AS load_day
        FROM (SELECT DISTINCT coalesce(fs_fact_source, '2') AS source_system FROM shipments)
    )
    LEFT JOIN shipments
        ON coalesce(fs_fact_source, '2') = source_system AND fs_etl_load_date::DATE = load_day
    GROUP BY source_system, load_day
)
WHERE load_day >= DATE '2024-06-01'
