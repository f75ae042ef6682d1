-- Per segment dimension and milestone month, the value with the highest mean retention over cohorts.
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
seg_values AS (
  SELECT customer_id, cohort, month_index, 'frequency' AS dimension, frequency AS value FROM cm
  UNION ALL SELECT customer_id, cohort, month_index, 'source', source FROM cm
  UNION ALL SELECT customer_id, cohort, month_index, 'medium', medium FROM cm
  UNION ALL SELECT customer_id, cohort, month_index, 'psp', coalesce(psp, 'CB') FROM cm
  UNION ALL SELECT customer_id, cohort, month_index, 'revenue_band', CASE WHEN coalesce(revenue, 0) > 20 THEN '>20€' WHEN coalesce(revenue, 0) > 15 THEN '15-20€'
     WHEN coalesce(revenue, 0) > 10 THEN '10-15€' WHEN coalesce(revenue, 0) > 5 THEN '5-10€'
     WHEN coalesce(revenue, 0) > 0 THEN '0-5€' END FROM cm),
seg_counts AS (
  SELECT dimension, value, cohort, month_index, count(*) AS active FROM seg_values
  WHERE value IS NOT NULL GROUP BY dimension, value, cohort, month_index),
seg AS (
  SELECT dimension, value, cohort, month_index, initial AS initial_customers, active AS active_customers,
         (CASE WHEN CAST(initial AS HUGEINT) > 0 THEN CAST(((CAST(active * 100 AS HUGEINT) * 100) // CAST(initial AS HUGEINT)) + CASE WHEN 2 * ((CAST(active * 100 AS HUGEINT) * 100) % CAST(initial AS HUGEINT)) > CAST(initial AS HUGEINT) OR (2 * ((CAST(active * 100 AS HUGEINT) * 100) % CAST(initial AS HUGEINT)) = CAST(initial AS HUGEINT) AND ((CAST(active * 100 AS HUGEINT) * 100) // CAST(initial AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS retention_pct
  FROM (SELECT *, max(CASE WHEN month_index = 0 THEN active END)
                  OVER (PARTITION BY dimension, value, cohort) AS initial FROM seg_counts)
  WHERE initial >= 10),
agg AS (
  SELECT dimension, value, month_index, (sum(round(retention_pct * 100)) / (count(retention_pct) * 100.0)) AS mean_pct,
         sum(initial_customers) AS initial_total
  FROM seg WHERE month_index IN (1, 6, 12, 24) GROUP BY dimension, value, month_index)
SELECT dimension, month_index, value, mean_pct, initial_total FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, month_index ORDER BY mean_pct DESC, value) AS rk FROM agg)
WHERE rk = 1
