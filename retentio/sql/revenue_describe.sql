-- Count, mean, deviation, quartiles and range of revenue over customer months.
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
r AS (SELECT coalesce(revenue, 0) AS revenue FROM cm)
SELECT count(revenue) AS n, CAST(avg(revenue) AS DOUBLE) AS mean, stddev_samp(CAST(revenue AS DOUBLE)) AS stddev, min(CAST(revenue AS DOUBLE)) AS min, quantile_cont(CAST(revenue AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(revenue AS DOUBLE), 0.5) AS median, quantile_cont(CAST(revenue AS DOUBLE), 0.75) AS q75, max(CAST(revenue AS DOUBLE)) AS max FROM r
