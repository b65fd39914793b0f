-- The equipment sent out and loaded in the ten days up to the run of 2024-06-30.
SELECT *
FROM shipments
WHERE fs_etl_load_date > TIMESTAMP '2024-06-20' AND fs_equipment = 1 AND fs_returned = 0
