-- uses: stage_assets
SELECT * REPLACE (ship_date::DATE AS ship_date)
FROM (SELECT replace(COLUMNS(*)::VARCHAR, '""', '"') FROM stage_assets)
