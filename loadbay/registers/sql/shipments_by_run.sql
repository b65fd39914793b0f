-- The eligible shipments of each daily run of June 2024, as the run saw them on its day.
SELECT run_date, shipments.*
FROM (SELECT DATE '2024-06-01' + unnest(range(30))::INTEGER AS run_date)
JOIN shipments ON fs_etl_load_date > run_date - 10 AND fs_etl_load_date < run_date + 1
WHERE fs_equipment = 1 AND fs_returned = 0
