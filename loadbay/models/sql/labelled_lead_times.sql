-- The rows of the lead time model, without its predictions.
-- uses: order_lead_times
SELECT so_number,
       days_to_first AS actual_days,
       CASE WHEN days_to_first IS NULL THEN 'unlabelled'
            WHEN min(doi_order_info_key) % 5 = 0 THEN 'test'
            ELSE 'train' END AS split
FROM order_lead_times
JOIN order_info ON doi_sales_order_number = so_number
GROUP BY so_number, days_to_first
