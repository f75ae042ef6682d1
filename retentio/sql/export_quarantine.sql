-- Every finding about a payment line: missing ids and dates, reversed dates, unreadable amounts and copies.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH typed AS (
SELECT *, (CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END) AS start_text_ts, (CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END) AS end_text_ts,
  (CASE WHEN start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12 AND start_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d') END) AS start_part_ts,
  (CASE WHEN end_year BETWEEN 1 AND 9999 AND end_month BETWEEN 1 AND 12 AND end_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d') END) AS end_part_ts, TRY_CAST(replace(revenue_raw, ',', '.') AS DECIMAL(18,4)) AS revenue
FROM payments),
lines AS (
  SELECT *, coalesce(start_text_ts, start_part_ts) AS start_ts, coalesce(end_text_ts, end_part_ts) AS end_ts,
         min(line_no) OVER (PARTITION BY customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at) AS first_line
  FROM typed AS payments)
SELECT line_no, 'no_subscription' AS finding FROM lines WHERE subscription_id IS NULL
UNION ALL SELECT line_no, 'no_customer' FROM lines WHERE customer_id IS NULL
UNION ALL SELECT line_no, 'no_start' FROM lines WHERE start_ts IS NULL
UNION ALL SELECT line_no, 'no_end' FROM lines
  WHERE end_ts IS NULL AND NOT (coalesce(contains(lower(frequency), 'monthly'), false) AND start_ts IS NOT NULL)
UNION ALL SELECT line_no, 'reversed' FROM lines WHERE end_ts < start_ts
UNION ALL SELECT line_no, 'bad_revenue' FROM lines WHERE revenue_raw IS NOT NULL AND revenue IS NULL
UNION ALL SELECT line_no, 'copy' FROM lines WHERE line_no > first_line
