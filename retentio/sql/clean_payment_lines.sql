-- Cleaned payment lines of the cohort model: dates built from their parts, lines with both dates and a customer.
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
    AND (CASE WHEN end_year BETWEEN 1 AND 9999 AND end_month BETWEEN 1 AND 12 AND end_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d') END) IS NOT NULL)
SELECT * FROM clean
