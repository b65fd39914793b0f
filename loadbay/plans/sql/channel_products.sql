SELECT lk_value AS pro_desc, dc_key AS dr_dc_key
FROM (SELECT dc_key, unnest(dc_region_products) AS code FROM channels)
JOIN lookups ON lk_kind = 'catalog' AND lk_code = code
