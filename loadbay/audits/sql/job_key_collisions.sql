-- uses: keyed_jobs
SELECT dj_job_key, job_key,
       count(DISTINCT parts) OVER (PARTITION BY job_key) AS address_count,
       count(*) OVER (PARTITION BY parts) AS same_address_rows
FROM keyed_jobs
WHERE job_key IS NOT NULL
QUALIFY address_count > 1
