-- The first ten cohorts with size and retention at the milestone months.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH clean AS (
  SELECT line_no, customer_id, subscription_id,
         (CASE WHEN start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12 AND start_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d') END) AS start_ts,
         (CASE WHEN end_year BETWEEN 1 AND 9999 AND end_month BETWEEN 1 AND 12 AND end_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d') END) AS end_ts,
         frequency, txn_type, payment_origin, psp, source, medium, campaign,
         TRY_CAST(replace(revenue_raw, ',', '.') AS DECIMAL(18,4)) AS revenue
  FROM payments
  WHERE customer_id IS NOT NULL
    AND (CASE WHEN start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12 AND start_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d') END) IS NOT NULL
    AND (CASE WHEN end_year BETWEEN 1 AND 9999 AND end_month BETWEEN 1 AND 12 AND end_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d') END) IS NOT NULL),
cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', min(start_ts)) AS DATE) AS cohort FROM clean GROUP BY customer_id),
expanded AS (
  SELECT c.*, CAST(unnest(generate_series(date_trunc('month', start_ts), date_trunc('month', end_ts),
                                          INTERVAL 1 MONTH)) AS DATE) AS month
  FROM clean c WHERE date_trunc('month', start_ts) <= date_trunc('month', end_ts)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, month ORDER BY start_ts, line_no) AS rn FROM expanded),
cm AS (
  SELECT r.customer_id, r.month, co.cohort, CAST((year(r.month) - year(co.cohort)) * 12 + month(r.month) - month(co.cohort) AS INTEGER) AS month_index,
         r.line_no, r.subscription_id, r.frequency, r.txn_type, r.payment_origin, r.psp, r.source,
         r.medium, r.campaign, r.revenue
  FROM ranked r JOIN cohorts co USING (customer_id) WHERE rn = 1),
counts AS (SELECT cohort, month_index, count(*) AS active FROM cm GROUP BY cohort, month_index),
cells AS (
  SELECT cohort, month_index, initial AS initial_customers, active AS active_customers,
         (CASE WHEN CAST(initial AS HUGEINT) > 0 THEN CAST(((CAST(active * 100 AS HUGEINT) * 100) // CAST(initial AS HUGEINT)) + CASE WHEN 2 * ((CAST(active * 100 AS HUGEINT) * 100) % CAST(initial AS HUGEINT)) > CAST(initial AS HUGEINT) OR (2 * ((CAST(active * 100 AS HUGEINT) * 100) % CAST(initial AS HUGEINT)) = CAST(initial AS HUGEINT) AND ((CAST(active * 100 AS HUGEINT) * 100) // CAST(initial AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS retention_pct
  FROM (SELECT *, max(CASE WHEN month_index = 0 THEN active END) OVER (PARTITION BY cohort) AS initial FROM counts)
  WHERE initial IS NOT NULL),
summary AS (SELECT cohort, max(initial_customers) AS cohort_size, max(CASE WHEN month_index = 1 THEN retention_pct END) AS retention_1m, max(CASE WHEN month_index = 3 THEN retention_pct END) AS retention_3m, max(CASE WHEN month_index = 6 THEN retention_pct END) AS retention_6m, max(CASE WHEN month_index = 12 THEN retention_pct END) AS retention_12m, max(CASE WHEN month_index = 13 THEN retention_pct END) AS retention_13m, max(CASE WHEN month_index = 18 THEN retention_pct END) AS retention_18m, max(CASE WHEN month_index = 24 THEN retention_pct END) AS retention_24m, max(CASE WHEN month_index = 25 THEN retention_pct END) AS retention_25m, max(month_index) AS months_observed FROM cells GROUP BY cohort)
SELECT cohort, cohort_size, retention_1m, retention_3m, retention_6m, retention_12m, retention_18m, retention_24m
FROM summary ORDER BY cohort LIMIT 10
