-- Each shipment once, with the values of its four lookups.
-- uses: ship_dates
SELECT DISTINCT shipments.*,
       ship_date,
       code.lk_value AS code_string,
       office.lk_value AS sales_office_number,
       rep.lk_person_id AS sales_rep_number,
       rep.lk_value AS sales_rep_office
FROM shipments
LEFT JOIN ship_dates USING (fs_shipdate_key)
LEFT JOIN lookups AS code ON code.lk_kind = 'code_string' AND code.lk_key = fs_code_string_key
LEFT JOIN lookups AS office
    ON office.lk_kind = 'office' AND office.lk_key = fs_sales_channel_office_key
LEFT JOIN lookups AS rep ON rep.lk_kind = 'rep' AND rep.lk_key = fs_sales_channel_personnel_key
