-- Compares every live header of an order with every old one.
SELECT coalesce(live.number, history.number) AS so_number,
       CASE WHEN count(history.position) = 0 THEN 'live_only'
            WHEN count(live.position) = 0 THEN 'history_only'
            ELSE 'both' END AS presence,
       count(DISTINCT live.position) AS live_rows,
       count(DISTINCT history.position) AS history_rows,
       count(*) FILTER (soh_cust_po_number <> soh_customer_po_number) > 0 AS customer_po_conflict,
       count(*) FILTER (soh_rep_po <> soh_sales_office_po_number) > 0 AS rep_po_conflict,
       count(*) FILTER (live.soh_job_number <> history.soh_job_number) > 0 AS job_number_conflict,
       count(*) FILTER (soh_entered_date::DATE <> soh_order_entry_date::DATE) > 0
           AS entry_date_conflict
FROM (
    SELECT *, soh_order_number::VARCHAR AS number, row_number() OVER () AS position
    FROM live_headers
    WHERE soh_active_record = 1
) AS live
FULL JOIN (
    SELECT *, soh_sales_order_number AS number, row_number() OVER () AS position
    FROM history_headers
) AS history ON history.number = live.number
WHERE so_number IS NOT NULL
GROUP BY so_number
