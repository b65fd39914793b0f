-- The date dimension's text as a date, where it is one.
SELECT lk_key AS fs_shipdate_key,
       CASE WHEN regexp_full_match(lk_value, '\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(lk_value, '%m/%d/%Y')::DATE END AS ship_date
FROM lookups
WHERE lk_kind = 'date'
