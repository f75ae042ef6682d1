-- Payment lines with lines equal in every column but line_no kept once.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
SELECT min(line_no) AS line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at FROM payments GROUP BY ALL
