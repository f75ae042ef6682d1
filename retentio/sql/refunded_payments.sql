-- Payment lines whose newest version takes the money back.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
WITH versions AS (
  SELECT line_no, 0 AS revision, 0 AS resent, 'update' AS change_kind, customer_id, subscription_id, revenue_raw, exported_at FROM payments
  UNION
  SELECT line_no, revision, 1, change_kind, customer_id, subscription_id, revenue_raw, exported_at FROM payment_reexports
  WHERE line_no IN (SELECT line_no FROM payments)),
numbered AS (
  SELECT *, TRY_CAST(replace(revenue_raw, ',', '.') AS DECIMAL(18,4)) AS amount,
         row_number() OVER (PARTITION BY line_no ORDER BY revision, resent) AS nth FROM versions),
newest AS (SELECT * FROM numbered QUALIFY nth = max(nth) OVER (PARTITION BY line_no)),
paid AS (SELECT line_no, max(nth) AS nth, max_by(amount, nth) AS amount FROM numbered WHERE amount > 0 GROUP BY line_no),
taken_back AS (
  SELECT v.line_no, min_by(v.exported_at, v.nth) AS refunded_at FROM numbered v LEFT JOIN paid p USING (line_no)
  WHERE v.amount <= 0 AND v.nth > coalesce(p.nth, 0) GROUP BY v.line_no)
SELECT n.line_no, n.customer_id, n.subscription_id, p.amount AS paid_amount, n.amount AS booked_amount, t.refunded_at
FROM newest n LEFT JOIN paid p USING (line_no) JOIN taken_back t USING (line_no)
WHERE n.change_kind <> 'delete' AND (n.amount < 0 OR (n.amount = 0 AND p.line_no IS NOT NULL))
