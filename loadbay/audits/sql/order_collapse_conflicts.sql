-- uses: order_enrich
SELECT warehouse_id, column_name,
       if(regexp_matches(column_name, '^(source_|sales_rep_|job_|billto_|vertical_)'),
          'competes', 'splits') AS effect,
       count(DISTINCT value) + (effect = 'splits' AND count(value) < count(*))::INTEGER
           AS value_count,
       min(value) AS least_value,
       max(value) AS greatest_value
FROM order_enrich UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (* EXCLUDE (warehouse_id, history_header_key, history_orig_header_id))
)
WHERE warehouse_id IS NOT NULL
GROUP BY warehouse_id, column_name
HAVING value_count > 1
