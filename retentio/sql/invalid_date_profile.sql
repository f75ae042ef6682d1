-- Lines of monthly subscriptions with an unparseable date profiled against the rest.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH collapsed AS (SELECT subscription_id, arg_min(customer_id, line_no) FILTER (WHERE customer_id IS NOT NULL) AS customer_id, arg_min(start_raw, line_no) FILTER (WHERE start_raw IS NOT NULL) AS start_raw, arg_min(start_year, line_no) FILTER (WHERE start_year IS NOT NULL) AS start_year, arg_min(start_month, line_no) FILTER (WHERE start_month IS NOT NULL) AS start_month, arg_min(start_day, line_no) FILTER (WHERE start_day IS NOT NULL) AS start_day, arg_max(end_raw, line_no) FILTER (WHERE end_raw IS NOT NULL) AS end_raw, arg_min(end_year, line_no) FILTER (WHERE end_year IS NOT NULL) AS end_year, arg_min(end_month, line_no) FILTER (WHERE end_month IS NOT NULL) AS end_month, arg_min(end_day, line_no) FILTER (WHERE end_day IS NOT NULL) AS end_day, arg_min(frequency, line_no) FILTER (WHERE frequency IS NOT NULL) AS frequency, arg_min(txn_type, line_no) FILTER (WHERE txn_type IS NOT NULL) AS txn_type, arg_min(payment_origin, line_no) FILTER (WHERE payment_origin IS NOT NULL) AS payment_origin, arg_min(psp, line_no) FILTER (WHERE psp IS NOT NULL) AS psp, arg_min(source, line_no) FILTER (WHERE source IS NOT NULL) AS source, arg_min(medium, line_no) FILTER (WHERE medium IS NOT NULL) AS medium, arg_min(campaign, line_no) FILTER (WHERE campaign IS NOT NULL) AS campaign, arg_min(coupon_code, line_no) FILTER (WHERE coupon_code IS NOT NULL) AS coupon_code, arg_min(custom_discount, line_no) FILTER (WHERE custom_discount IS NOT NULL) AS custom_discount, arg_min(paid_date_raw, line_no) FILTER (WHERE paid_date_raw IS NOT NULL) AS paid_date_raw, arg_min(revenue_raw, line_no) FILTER (WHERE revenue_raw IS NOT NULL) AS revenue_raw, min(line_no) AS first_line_no FROM payments WHERE subscription_id IS NOT NULL GROUP BY subscription_id),
flags AS (SELECT subscription_id, ((CASE WHEN regexp_full_match(start_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(start_raw, 1, 4) >= '0001' AND (length(start_raw) = 10 OR substr(start_raw, 18, 2) < '60') THEN (CASE WHEN length(start_raw) = 19 THEN try_strptime(start_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(start_raw, '%Y-%m-%d') END) END) IS NULL OR (CASE WHEN regexp_full_match(end_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND substr(end_raw, 1, 4) >= '0001' AND (length(end_raw) = 10 OR substr(end_raw, 18, 2) < '60') THEN (CASE WHEN length(end_raw) = 19 THEN try_strptime(end_raw, '%Y-%m-%d %H:%M:%S') ELSE try_strptime(end_raw, '%Y-%m-%d') END) END) IS NULL) AS invalid
          FROM collapsed WHERE coalesce(contains(lower(frequency), 'monthly'), false)),
units AS (SELECT p.*, coalesce(p.campaign, p.coupon_code, 'Offre Standard') AS offer_name,
                 CASE WHEN f.invalid THEN 'invalid' ELSE 'valid' END AS grp
          FROM payments p JOIN flags f USING (subscription_id)
          WHERE EXISTS (SELECT 1 FROM flags WHERE invalid)),
plong AS (SELECT grp, 1 AS w, 'offer_name' AS attribute, CAST(offer_name AS VARCHAR) AS value FROM units
  UNION ALL SELECT grp, 1 AS w, 'payment_origin' AS attribute, CAST(payment_origin AS VARCHAR) AS value FROM units
  UNION ALL SELECT grp, 1 AS w, 'psp' AS attribute, CAST(psp AS VARCHAR) AS value FROM units
  UNION ALL SELECT grp, 1 AS w, 'source' AS attribute, CAST(source AS VARCHAR) AS value FROM units
  UNION ALL SELECT grp, 1 AS w, 'medium' AS attribute, CAST(medium AS VARCHAR) AS value FROM units),
pcnt AS (SELECT attribute, value, sum(CASE WHEN grp = 'invalid' THEN w ELSE 0 END) AS n_invalid, sum(CASE WHEN grp = 'valid' THEN w ELSE 0 END) AS n_valid FROM plong WHERE value IS NOT NULL AND grp IN ('invalid', 'valid')
         GROUP BY attribute, value),
pden AS (SELECT *, sum(n_invalid) OVER (PARTITION BY attribute) AS d_invalid, sum(n_valid) OVER (PARTITION BY attribute) AS d_valid FROM pcnt),
prk AS (SELECT *, CAST(row_number() OVER (PARTITION BY attribute
          ORDER BY n_invalid * 1.0 / nullif(d_invalid, 0) DESC NULLS LAST, value) AS INTEGER) AS rank FROM pden)
SELECT attribute, value, rank, coalesce((CASE WHEN CAST(d_invalid AS HUGEINT) > 0 THEN CAST(((CAST(n_invalid * 100 AS HUGEINT) * 100) // CAST(d_invalid AS HUGEINT)) + CASE WHEN 2 * ((CAST(n_invalid * 100 AS HUGEINT) * 100) % CAST(d_invalid AS HUGEINT)) > CAST(d_invalid AS HUGEINT) OR (2 * ((CAST(n_invalid * 100 AS HUGEINT) * 100) % CAST(d_invalid AS HUGEINT)) = CAST(d_invalid AS HUGEINT) AND ((CAST(n_invalid * 100 AS HUGEINT) * 100) // CAST(d_invalid AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END), 0.0) AS invalid_pct, coalesce((CASE WHEN CAST(d_valid AS HUGEINT) > 0 THEN CAST(((CAST(n_valid * 100 AS HUGEINT) * 100) // CAST(d_valid AS HUGEINT)) + CASE WHEN 2 * ((CAST(n_valid * 100 AS HUGEINT) * 100) % CAST(d_valid AS HUGEINT)) > CAST(d_valid AS HUGEINT) OR (2 * ((CAST(n_valid * 100 AS HUGEINT) * 100) % CAST(d_valid AS HUGEINT)) = CAST(d_valid AS HUGEINT) AND ((CAST(n_valid * 100 AS HUGEINT) * 100) // CAST(d_valid AS HUGEINT)) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100.0 END), 0.0) AS valid_pct FROM prk WHERE rank <= 10
