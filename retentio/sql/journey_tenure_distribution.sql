-- Journeys per tenure in months, overall and per initial offer, with their share and the share lasting at least that long.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH dedup AS (SELECT min(line_no) AS line_no, customer_id, subscription_id, start_raw, start_year, start_month, start_day, end_raw, end_year, end_month, end_day, frequency, txn_type, payment_origin, psp, source, medium, campaign, coupon_code, custom_discount, paid_date_raw, revenue_raw, exported_at FROM payments GROUP BY ALL),
collapsed AS (SELECT subscription_id, arg_min(customer_id, line_no) FILTER (WHERE customer_id IS NOT NULL) AS customer_id, arg_min(start_raw, line_no) FILTER (WHERE start_raw IS NOT NULL) AS start_raw, arg_min(start_year, line_no) FILTER (WHERE start_year IS NOT NULL) AS start_year, arg_min(start_month, line_no) FILTER (WHERE start_month IS NOT NULL) AS start_month, arg_min(start_day, line_no) FILTER (WHERE start_day IS NOT NULL) AS start_day, arg_max(end_raw, line_no) FILTER (WHERE end_raw IS NOT NULL) AS end_raw, arg_min(end_year, line_no) FILTER (WHERE end_year IS NOT NULL) AS end_year, arg_min(end_month, line_no) FILTER (WHERE end_month IS NOT NULL) AS end_month, arg_min(end_day, line_no) FILTER (WHERE end_day IS NOT NULL) AS end_day, arg_min(frequency, line_no) FILTER (WHERE frequency IS NOT NULL) AS frequency, arg_min(txn_type, line_no) FILTER (WHERE txn_type IS NOT NULL) AS txn_type, arg_min(payment_origin, line_no) FILTER (WHERE payment_origin IS NOT NULL) AS payment_origin, arg_min(psp, line_no) FILTER (WHERE psp IS NOT NULL) AS psp, arg_min(source, line_no) FILTER (WHERE source IS NOT NULL) AS source, arg_min(medium, line_no) FILTER (WHERE medium IS NOT NULL) AS medium, arg_min(campaign, line_no) FILTER (WHERE campaign IS NOT NULL) AS campaign, arg_min(coupon_code, line_no) FILTER (WHERE coupon_code IS NOT NULL) AS coupon_code, arg_min(custom_discount, line_no) FILTER (WHERE custom_discount IS NOT NULL) AS custom_discount, arg_min(paid_date_raw, line_no) FILTER (WHERE paid_date_raw IS NOT NULL) AS paid_date_raw, arg_min(revenue_raw, line_no) FILTER (WHERE revenue_raw IS NOT NULL) AS revenue_raw, min(line_no) AS first_line_no FROM dedup WHERE subscription_id IS NOT NULL GROUP BY subscription_id),
rep0 AS (SELECT *, (CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END) AS st, (CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END) AS et, coalesce((CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END), (CASE WHEN start_year BETWEEN 1 AND 9999 AND start_month BETWEEN 1 AND 12 AND start_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', start_year, start_month, start_day), '%Y-%m-%d') END)) AS start_ts, coalesce((CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END), (CASE WHEN end_year BETWEEN 1 AND 9999 AND end_month BETWEEN 1 AND 12 AND end_day BETWEEN 1 AND 31 THEN try_strptime(printf('%04d-%02d-%02d', end_year, end_month, end_day), '%Y-%m-%d') END)) AS end0 FROM collapsed),
rep1 AS (SELECT *, (coalesce(contains(lower(frequency), 'monthly'), false) AND start_ts IS NOT NULL AND end0 IS NULL) AS imputed FROM rep0),
rep2 AS (SELECT *, CASE WHEN imputed THEN start_ts + INTERVAL 30 DAY ELSE end0 END AS end_ts,
                CASE WHEN imputed THEN 'imputed' WHEN st IS NULL OR et IS NULL THEN 'reconstructed' ELSE 'original' END
                AS repair_method FROM rep1),
repaired AS (
  SELECT subscription_id, customer_id, start_ts, end_ts, frequency,
         coalesce(campaign, coupon_code, 'Offre Standard') AS offer_name, txn_type, payment_origin, psp, source,
         medium, campaign, coupon_code, revenue_raw, repair_method FROM rep2 WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
g1 AS (SELECT *, lag(end_ts) OVER (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, subscription_id) AS prev_end_ts
       FROM repaired WHERE customer_id IS NOT NULL),
g2 AS (SELECT *, CAST(floor((epoch(start_ts) - epoch(prev_end_ts)) / 86400) AS BIGINT) AS gap_days FROM g1),
g3 AS (SELECT *, (gap_days IS NULL OR gap_days >= (CASE WHEN coalesce(contains(lower(frequency), 'monthly'), false) THEN 35 ELSE 90 END)) AS is_new_journey FROM g2),
g4 AS (SELECT *, sum(CAST(is_new_journey AS BIGINT)) OVER (PARTITION BY customer_id ORDER BY start_ts ASC NULLS LAST, subscription_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS journey_no FROM g3),
journeys AS (SELECT *, CAST(customer_id AS VARCHAR) || '_' || CAST(journey_no AS VARCHAR) AS journey_id,
                    min(start_ts) OVER (PARTITION BY customer_id, journey_no) AS journey_start_ts FROM g4),
tenure AS (
  SELECT customer_id, journey_no, any_value(journey_id) AS journey_id, min(journey_start_ts) AS journey_start_ts,
         CAST((year(max(end_ts)) - year(min(journey_start_ts))) * 12 + month(max(end_ts)) - month(min(journey_start_ts)) AS INTEGER) AS tenure, count(*) AS subscriptions, first(offer_name ORDER BY start_ts, subscription_id) AS offer_name, first(frequency ORDER BY start_ts, subscription_id) AS frequency, first(psp ORDER BY start_ts, subscription_id) AS psp, first(payment_origin ORDER BY start_ts, subscription_id) AS payment_origin, first(source ORDER BY start_ts, subscription_id) AS source, first(medium ORDER BY start_ts, subscription_id) AS medium, first(campaign ORDER BY start_ts, subscription_id) AS campaign FROM journeys GROUP BY customer_id, journey_no),
grouped AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, tenure FROM tenure
  UNION ALL SELECT 'offer_name', offer_name, tenure FROM tenure WHERE offer_name IS NOT NULL),
counts AS (SELECT dimension, value, tenure, count(*) AS journeys FROM grouped GROUP BY dimension, value, tenure),
totals AS (
  SELECT *, sum(journeys) OVER (PARTITION BY dimension, value) AS total,
         sum(journeys) OVER (PARTITION BY dimension, value ORDER BY tenure DESC NULLS LAST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_least
  FROM counts)
SELECT dimension, value, tenure, journeys, (CASE WHEN CAST(total AS HUGEINT) > 0 THEN CAST(((CAST(journeys * 100 AS HUGEINT) * 100) // CAST(total AS HUGEINT)) + CASE WHEN 2 * ((CAST(journeys * 100 AS HUGEINT) * 100) % CAST(total AS HUGEINT)) > CAST(total AS HUGEINT) OR (2 * ((CAST(journeys * 100 AS HUGEINT) * 100) % CAST(total AS HUGEINT)) = CAST(total AS HUGEINT) AND ((CAST(journeys * 100 AS HUGEINT) * 100) // CAST(total AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) AS share_pct,
       CASE WHEN tenure IS NOT NULL THEN (CASE WHEN CAST(total AS HUGEINT) > 0 THEN CAST(((CAST(at_least * 100 AS HUGEINT) * 100) // CAST(total AS HUGEINT)) + CASE WHEN 2 * ((CAST(at_least * 100 AS HUGEINT) * 100) % CAST(total AS HUGEINT)) > CAST(total AS HUGEINT) OR (2 * ((CAST(at_least * 100 AS HUGEINT) * 100) % CAST(total AS HUGEINT)) = CAST(total AS HUGEINT) AND ((CAST(at_least * 100 AS HUGEINT) * 100) // CAST(total AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END) END AS surviving_pct
FROM totals
