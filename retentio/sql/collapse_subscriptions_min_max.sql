-- One row per subscription with its earliest parsed order date and latest parsed expiry date.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH minmax AS (SELECT subscription_id, arg_min(customer_id, line_no) FILTER (WHERE customer_id IS NOT NULL) AS customer_id, min((CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END)) AS start_ts, max((CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END)) AS end_ts, arg_min(frequency, line_no) FILTER (WHERE frequency IS NOT NULL) AS frequency, arg_min(psp, line_no) FILTER (WHERE psp IS NOT NULL) AS psp, arg_min(payment_origin, line_no) FILTER (WHERE payment_origin IS NOT NULL) AS payment_origin, arg_min(source, line_no) FILTER (WHERE source IS NOT NULL) AS source, arg_min(medium, line_no) FILTER (WHERE medium IS NOT NULL) AS medium, arg_min(campaign, line_no) FILTER (WHERE campaign IS NOT NULL) AS campaign, arg_min(coupon_code, line_no) FILTER (WHERE coupon_code IS NOT NULL) AS coupon_code, arg_min(revenue_raw, line_no) FILTER (WHERE revenue_raw IS NOT NULL) AS revenue_raw FROM payments WHERE subscription_id IS NOT NULL GROUP BY subscription_id)
SELECT * FROM minmax
