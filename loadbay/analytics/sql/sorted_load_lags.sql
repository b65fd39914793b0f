-- All lags of each source and week in order, against which estimated quantiles can be placed.
-- uses: decoded_shipments
SELECT coalesce(fs_fact_source, '2') AS source_system,
       date_trunc('week', fs_etl_load_date)::DATE AS load_week,
       list_sort(list(date_diff('minute', ship_date::TIMESTAMP, fs_etl_load_date))) AS lags
FROM decoded_shipments
WHERE fs_etl_load_date IS NOT NULL AND ship_date IS NOT NULL
GROUP BY ALL
