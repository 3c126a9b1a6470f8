-- Per-customer two-year payment counts and mean days late, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE payment_status = 'Late') AS BIGINT) AS late_payments_count,
       CAST(AVG(CASE WHEN payment_status = 'Late' THEN days_late ELSE 0 END) AS DOUBLE) AS avg_days_late,
       CAST(COUNT(*) FILTER (WHERE payment_status = 'Failed') AS BIGINT) AS payment_failures,
       CAST(COUNT(payment_id) AS BIGINT) AS total_payments
FROM payments
WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 24 MONTH
GROUP BY customer_id
