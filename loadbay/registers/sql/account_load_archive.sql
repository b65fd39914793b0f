-- uses: accounts_by_run
SELECT * EXCLUDE (island)
FROM (
    SELECT * EXCLUDE (run_date),
           min(run_date) AS first_run,
           max(run_date) AS last_run,
           max(run_date) = DATE '2024-06-30' AS is_current
    FROM (
        SELECT *,
               day(run_date) - row_number() OVER (
                   PARTITION BY warehouse_id, name, phone, phone2, email, source_system
                   ORDER BY run_date
               ) AS island
        FROM accounts_by_run
    )
    GROUP BY ALL
)
