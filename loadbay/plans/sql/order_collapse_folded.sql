SELECT so_number, go_number, customer_po,
       count(DISTINCT doi_order_info_key) AS line_count,
       first(job_name ORDER BY lower(rtrim(job_name, ' ')) DESC, job_name DESC) AS job_name,
       first(market ORDER BY lower(rtrim(market, ' ')) DESC, market DESC) AS vertical_market,
       first(job ORDER BY lower(rtrim(job, ' ')) DESC, job DESC) AS job_number
FROM (
    SELECT doi_order_info_key,
           lower(rtrim(doi_sales_order_number, ' ')) AS so_number,
           lower(rtrim(doi_go_number, ' ')) AS go_number,
           lower(rtrim(soh_customer_po_number, ' ')) AS customer_po,
           doi_job_name AS job_name,
           doi_end_use AS market,
           soh_job_number AS job
    FROM order_info
    LEFT JOIN history_headers
        ON lower(rtrim(soh_sales_order_number, ' ')) = lower(rtrim(doi_sales_order_number, ' '))
)
GROUP BY so_number, go_number, customer_po
