-- Job sites with the trimmed parts of their address and the key made of these.
SELECT *, CASE WHEN list_count(parts) = 7 THEN 'J-' || array_to_string(parts, '') END AS job_key
FROM (
    SELECT *,
           [trim(part, ' ') FOR part IN [
               dj_job_address_line1, dj_job_address_line2, dj_job_city, dj_job_county,
               dj_job_state_province_code, dj_job_country_code, dj_job_postal_code
           ]] AS parts
    FROM job_sites
)
