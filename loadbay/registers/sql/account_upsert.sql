-- uses: accounts_by_run
SELECT * EXCLUDE (run_date),
       min(run_date) OVER (PARTITION BY warehouse_id) AS first_run,
       run_date AS last_run
FROM accounts_by_run
WHERE day(run_date) IN (16, 23, 30) AND warehouse_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY warehouse_id
    ORDER BY run_date DESC, name DESC NULLS LAST, phone DESC NULLS LAST, phone2 DESC NULLS LAST,
             email DESC NULLS LAST, source_system DESC
) = 1
