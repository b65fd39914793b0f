SELECT DISTINCT doi_order_info_key AS order_info_key,
       doi_sales_order_number AS so_number,
       doi_sales_order_line_number AS so_line_number,
       sol_tagging AS tag
FROM order_info
LEFT JOIN (
    SELECT doi_order_info_key, sol_tagging
    FROM (SELECT *, rtrim(doi_sales_order_line_number, ' ') AS line FROM order_info)
    JOIN history_lines ON sol_sales_order_number = doi_sales_order_number
    WHERE sol_unit_of_measure = 'EA' AND sol_subtype IS NULL
      AND (
          sol_sales_order_line_number IS NULL
          OR (length(line) <= 4 AND prefix(sol_sales_order_line_number, lpad(line, 4, '0')))
      )
) USING (doi_order_info_key)
