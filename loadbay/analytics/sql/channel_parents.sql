-- Each channel id with the parent that its oldest row names.
SELECT dc_id_no AS id, first(dc_parent_id_no ORDER BY dc_key) AS parent
FROM channels
WHERE dc_id_no IS NOT NULL
GROUP BY ALL
