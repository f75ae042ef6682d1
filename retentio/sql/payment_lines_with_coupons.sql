-- Payment lines with the details of their coupon code attached.
-- DuckDB SQL over the views payments, payment_reexports and coupons.
SELECT p.*, c.* FROM payments p LEFT JOIN coupons c ON p.coupon_code = c.coupon_id
