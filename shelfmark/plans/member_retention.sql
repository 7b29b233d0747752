WITH rents AS (
  SELECT * FROM rent_feed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, extracted_at DESC) = 1),
rented AS (SELECT library_member_id AS member, rent_date FROM rents WHERE library_member_id IS NOT NULL AND rent_date IS NOT NULL),
cohorts AS (SELECT member, CAST(date_trunc('month', min(rent_date)) AS DATE) AS cohort FROM rented GROUP BY member),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
activity AS (
  SELECT cohort, date_diff('month', cohort, CAST(rent_date AS DATE)) AS months_after, count(DISTINCT member) AS active
  FROM rented JOIN cohorts USING (member) GROUP BY ALL)
SELECT cohort, months_after, active, cohort_size, active / cohort_size AS share FROM activity JOIN sizes USING (cohort)
