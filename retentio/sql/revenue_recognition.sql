-- Money taken in, earned by service days and still owed as service, per month.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH live AS (
WITH versions AS (
  SELECT line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at, 0 AS revision, 'update' AS change_kind, 0 AS resent FROM payments
  UNION ALL
  SELECT line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at, revision, change_kind, 1 AS resent FROM payment_reexports
  WHERE line_no IN (SELECT line_no FROM payments)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY revision DESC, resent DESC) AS rn FROM versions)
SELECT line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at, CAST(revision AS INTEGER) AS revision FROM ranked
WHERE rn = 1 AND change_kind <> 'delete'),
payments AS (SELECT DISTINCT * EXCLUDE (line_no, revision) FROM live),
typed AS (
SELECT *, (CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END) AS start_text_ts, (CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END) AS end_text_ts,
  (CASE WHEN start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12 AND start_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d') END) AS start_part_ts,
  (CASE WHEN end_year BETWEEN 1 AND 9999 AND end_month BETWEEN 1 AND 12 AND end_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d') END) AS end_part_ts, TRY_CAST(replace(revenue_raw, ',', '.') AS DECIMAL(18,4)) AS revenue
FROM payments),
lines AS (
  SELECT row_number() OVER () AS n, CAST(coalesce(start_text_ts, start_part_ts) AS DATE) AS first_day,
         CAST(coalesce(end_text_ts, end_part_ts) AS DATE) AS end_day, revenue AS amount FROM typed),
booked AS (
  SELECT first_day, amount, CASE WHEN end_day > first_day THEN end_day ELSE first_day + 1 END AS end_day
  FROM lines WHERE first_day IS NOT NULL AND amount IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(first_day)), date_trunc('month', max(first_day)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM booked),
sums AS (
  SELECT month, coalesce(sum(CASE WHEN first_day >= month THEN amount END), 0) AS cash,
         coalesce(sum(CAST(amount AS DOUBLE) * (least(end_day, CAST(month + INTERVAL 1 MONTH AS DATE)) - greatest(first_day, month)) / (end_day - first_day)), 0) AS earned
  FROM months LEFT JOIN booked ON first_day < month + INTERVAL 1 MONTH AND end_day > month GROUP BY month),
totals AS (SELECT *, CAST(sum(cash) OVER (ORDER BY month) AS DOUBLE) - sum(earned) OVER (ORDER BY month) AS deferred FROM sums)
SELECT month, CAST(cash AS DOUBLE) AS cash, CASE WHEN abs(earned) < 0.0001 THEN 0.0 ELSE earned END AS earned,
       CASE WHEN abs(deferred) < 0.0001 THEN 0.0 ELSE deferred END AS deferred
FROM totals ORDER BY month
