-- uses: channel_products
SELECT lk_value AS continent,
       pro_desc AS product,
       count(DISTINCT dc_key) AS channel_count,
       count(DISTINCT dc_key) FILTER (dc_active_flag = 1) AS active_channel_count,
       count(dr_dc_key) AS region_count
FROM channels
LEFT JOIN channel_products ON dr_dc_key = dc_key
LEFT JOIN lookups ON lk_kind = 'continent' AND lk_key = dc_con_key
WHERE dc_agent_type IN ('REP', 'DIS', 'PRT', 'SVC', 'OEM')
GROUP BY ALL
