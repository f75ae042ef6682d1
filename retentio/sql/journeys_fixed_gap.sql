-- Journeys of text-dated subscriptions with a fixed 90-day gap.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH dedup AS (SELECT min(line_no) AS line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at FROM payments GROUP BY ALL),
collapsed AS (SELECT subscription_id, arg_min(customer_id, line_no) FILTER (WHERE customer_id IS NOT NULL) AS customer_id, arg_min(start_raw, line_no) FILTER (WHERE start_raw IS NOT NULL) AS start_raw, arg_min(start_year, line_no) FILTER (WHERE start_year IS NOT NULL) AS start_year, arg_min(start_month, line_no) FILTER (WHERE start_month IS NOT NULL) AS start_month, arg_min(start_day, line_no) FILTER (WHERE start_day IS NOT NULL) AS start_day, arg_max(end_raw, line_no) FILTER (WHERE end_raw IS NOT NULL) AS end_raw, arg_min(end_year, line_no) FILTER (WHERE end_year IS NOT NULL) AS end_year, arg_min(end_month, line_no) FILTER (WHERE end_month IS NOT NULL) AS end_month, arg_min(end_day, line_no) FILTER (WHERE end_day IS NOT NULL) AS end_day, arg_min(frequency, line_no) FILTER (WHERE frequency IS NOT NULL) AS frequency, arg_min(txn_type, line_no) FILTER (WHERE txn_type IS NOT NULL) AS txn_type, arg_min(payment_origin, line_no) FILTER (WHERE payment_origin IS NOT NULL) AS payment_origin, arg_min(psp, line_no) FILTER (WHERE psp IS NOT NULL) AS psp, arg_min(source, line_no) FILTER (WHERE source IS NOT NULL) AS source, arg_min(medium, line_no) FILTER (WHERE medium IS NOT NULL) AS medium, arg_min(campaign, line_no) FILTER (WHERE campaign IS NOT NULL) AS campaign, arg_min(coupon_code, line_no) FILTER (WHERE coupon_code IS NOT NULL) AS coupon_code, arg_min(custom_discount, line_no) FILTER (WHERE custom_discount IS NOT NULL) AS custom_discount, arg_min(paid_date_raw, line_no) FILTER (WHERE paid_date_raw IS NOT NULL) AS paid_date_raw, arg_min(revenue_raw, line_no) FILTER (WHERE revenue_raw IS NOT NULL) AS revenue_raw, min(line_no) AS first_line_no FROM dedup WHERE subscription_id IS NOT NULL GROUP BY subscription_id),
td AS (SELECT *, (CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END) AS start_ts, (CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END) AS end_ts FROM collapsed),
g1 AS (SELECT *, lag(end_ts) OVER (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, subscription_id) AS prev_end_ts
       FROM td WHERE customer_id IS NOT NULL),
g2 AS (SELECT *, CAST(floor((epoch(start_ts) - epoch(prev_end_ts)) / 86400) AS BIGINT) AS gap_days FROM g1),
g3 AS (SELECT *, (gap_days IS NULL OR gap_days >= 90) AS is_new_journey FROM g2),
g4 AS (SELECT *, sum(CAST(is_new_journey AS BIGINT)) OVER (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, subscription_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS journey_no FROM g3),
journeys AS (SELECT *, CAST(customer_id AS VARCHAR) || '_' || CAST(journey_no AS VARCHAR) AS journey_id,
                    min(start_ts) OVER (PARTITION BY customer_id, journey_no) AS journey_start_ts FROM g4)
SELECT subscription_id, customer_id, start_ts, end_ts, gap_days, is_new_journey, journey_no FROM journeys
