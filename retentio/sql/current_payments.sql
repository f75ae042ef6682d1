-- The payment export with the newest re-delivery of each line applied; withdrawn lines removed.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH versions AS (
  SELECT line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at, 0 AS revision, 'update' AS change_kind, 0 AS resent FROM payments
  UNION ALL
  SELECT line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at, revision, change_kind, 1 AS resent FROM payment_reexports
  WHERE line_no IN (SELECT line_no FROM payments)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY revision DESC, resent DESC) AS rn FROM versions)
SELECT line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at, CAST(revision AS INTEGER) AS revision FROM ranked
WHERE rn = 1 AND change_kind <> 'delete'
