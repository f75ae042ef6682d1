-- One row per subscription: first known value of each column in export order, last known expiry text.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH collapsed AS (SELECT subscription_id, arg_min(customer_id, line_no) FILTER (WHERE customer_id IS NOT NULL) AS customer_id, arg_min(start_raw, line_no) FILTER (WHERE start_raw IS NOT NULL) AS start_raw, arg_min(start_year, line_no) FILTER (WHERE start_year IS NOT NULL) AS start_year, arg_min(start_month, line_no) FILTER (WHERE start_month IS NOT NULL) AS start_month, arg_min(start_day, line_no) FILTER (WHERE start_day IS NOT NULL) AS start_day, arg_max(end_raw, line_no) FILTER (WHERE end_raw IS NOT NULL) AS end_raw, arg_min(end_year, line_no) FILTER (WHERE end_year IS NOT NULL) AS end_year, arg_min(end_month, line_no) FILTER (WHERE end_month IS NOT NULL) AS end_month, arg_min(end_day, line_no) FILTER (WHERE end_day IS NOT NULL) AS end_day, arg_min(frequency, line_no) FILTER (WHERE frequency IS NOT NULL) AS frequency, arg_min(txn_type, line_no) FILTER (WHERE txn_type IS NOT NULL) AS txn_type, arg_min(payment_origin, line_no) FILTER (WHERE payment_origin IS NOT NULL) AS payment_origin, arg_min(psp, line_no) FILTER (WHERE psp IS NOT NULL) AS psp, arg_min(source, line_no) FILTER (WHERE source IS NOT NULL) AS source, arg_min(medium, line_no) FILTER (WHERE medium IS NOT NULL) AS medium, arg_min(campaign, line_no) FILTER (WHERE campaign IS NOT NULL) AS campaign, arg_min(coupon_code, line_no) FILTER (WHERE coupon_code IS NOT NULL) AS coupon_code, arg_min(custom_discount, line_no) FILTER (WHERE custom_discount IS NOT NULL) AS custom_discount, arg_min(paid_date_raw, line_no) FILTER (WHERE paid_date_raw IS NOT NULL) AS paid_date_raw, arg_min(revenue_raw, line_no) FILTER (WHERE revenue_raw IS NOT NULL) AS revenue_raw, min(line_no) AS first_line_no FROM payments WHERE subscription_id IS NOT NULL GROUP BY subscription_id)
SELECT customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, first_line_no FROM collapsed
