-- Subscriptions earning more than the customer's previous subscription.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH collapsed AS (SELECT subscription_id, arg_min(customer_id, line_no) FILTER (WHERE customer_id IS NOT NULL) AS customer_id, arg_min(start_raw, line_no) FILTER (WHERE start_raw IS NOT NULL) AS start_raw, arg_min(start_year, line_no) FILTER (WHERE start_year IS NOT NULL) AS start_year, arg_min(start_month, line_no) FILTER (WHERE start_month IS NOT NULL) AS start_month, arg_min(start_day, line_no) FILTER (WHERE start_day IS NOT NULL) AS start_day, arg_max(end_raw, line_no) FILTER (WHERE end_raw IS NOT NULL) AS end_raw, arg_min(end_year, line_no) FILTER (WHERE end_year IS NOT NULL) AS end_year, arg_min(end_month, line_no) FILTER (WHERE end_month IS NOT NULL) AS end_month, arg_min(end_day, line_no) FILTER (WHERE end_day IS NOT NULL) AS end_day, arg_min(frequency, line_no) FILTER (WHERE frequency IS NOT NULL) AS frequency, arg_min(txn_type, line_no) FILTER (WHERE txn_type IS NOT NULL) AS txn_type, arg_min(payment_origin, line_no) FILTER (WHERE payment_origin IS NOT NULL) AS payment_origin, arg_min(psp, line_no) FILTER (WHERE psp IS NOT NULL) AS psp, arg_min(source, line_no) FILTER (WHERE source IS NOT NULL) AS source, arg_min(medium, line_no) FILTER (WHERE medium IS NOT NULL) AS medium, arg_min(campaign, line_no) FILTER (WHERE campaign IS NOT NULL) AS campaign, arg_min(coupon_code, line_no) FILTER (WHERE coupon_code IS NOT NULL) AS coupon_code, arg_min(custom_discount, line_no) FILTER (WHERE custom_discount IS NOT NULL) AS custom_discount, arg_min(paid_date_raw, line_no) FILTER (WHERE paid_date_raw IS NOT NULL) AS paid_date_raw, arg_min(revenue_raw, line_no) FILTER (WHERE revenue_raw IS NOT NULL) AS revenue_raw, min(line_no) AS fl FROM payments WHERE subscription_id IS NOT NULL GROUP BY subscription_id),
subs AS (SELECT *, (CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END) AS start_ts, TRY_CAST(replace(revenue_raw, ',', '.') AS DECIMAL(18,4)) AS revenue,
                coalesce(campaign, coupon_code, 'Offre Standard') AS offer_name FROM collapsed),
s AS (SELECT * FROM subs WHERE customer_id IS NOT NULL AND start_ts IS NOT NULL AND revenue IS NOT NULL),
p AS (SELECT customer_id, subscription_id, start_ts, revenue, offer_name, frequency, coupon_code, psp, payment_origin, source, medium, campaign, lag(subscription_id) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_subscription_id, lag(start_ts) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_start_ts, lag(revenue) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_revenue, lag(offer_name) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_offer_name, lag(frequency) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_frequency, lag(coupon_code) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_coupon_code, lag(psp) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_psp, lag(payment_origin) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_payment_origin, lag(source) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_source, lag(medium) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_medium, lag(campaign) OVER (PARTITION BY customer_id ORDER BY start_ts, subscription_id) AS prev_campaign FROM s)
SELECT * FROM p WHERE revenue > prev_revenue
