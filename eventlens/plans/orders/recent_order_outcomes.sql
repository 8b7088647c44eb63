-- The orders that order_timeout_risk scores, with their true outcomes.
SELECT order_id, create_s, pay_s IS NULL OR pay_s >= create_s + 900 AS timed_out
FROM $first_payments
QUALIFY max(create_s) OVER () - create_s < 172800
