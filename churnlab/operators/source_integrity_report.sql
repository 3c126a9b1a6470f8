-- Integrity counts per churn input at the clock 2025-01-01 00:00:00, written for DuckDB.
SELECT 'customers' AS table_name, 'null_key' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM customers
UNION ALL
SELECT 'customers', 'repeated_row', CAST((SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT)
UNION ALL
SELECT 'customers', 'future_dated', CAST(COUNT(*) FILTER (WHERE created_date > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'duplicate_key', CAST(COUNT(*) - COUNT(DISTINCT customer_id) AS BIGINT) FROM customers
UNION ALL
SELECT 'usage_data' AS table_name, 'null_key' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM usage_data
UNION ALL
SELECT 'usage_data', 'repeated_row', CAST((SELECT COUNT(*) FROM usage_data) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM usage_data)) AS BIGINT)
UNION ALL
SELECT 'usage_data', 'future_dated', CAST(COUNT(*) FILTER (WHERE usage_date > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM usage_data
UNION ALL
SELECT 'usage_data', 'unknown_customer', CAST(COUNT(*) AS BIGINT) FROM usage_data WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'payments' AS table_name, 'null_key' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM payments
UNION ALL
SELECT 'payments', 'repeated_row', CAST((SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT)
UNION ALL
SELECT 'payments', 'future_dated', CAST(COUNT(*) FILTER (WHERE payment_date > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM payments
UNION ALL
SELECT 'payments', 'unknown_customer', CAST(COUNT(*) AS BIGINT) FROM payments WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'support_tickets' AS table_name, 'null_key' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'repeated_row', CAST((SELECT COUNT(*) FROM support_tickets) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM support_tickets)) AS BIGINT)
UNION ALL
SELECT 'support_tickets', 'future_dated', CAST(COUNT(*) FILTER (WHERE created_date > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'unknown_customer', CAST(COUNT(*) AS BIGINT) FROM support_tickets WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'customer_interactions' AS table_name, 'null_key' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM customer_interactions
UNION ALL
SELECT 'customer_interactions', 'repeated_row', CAST((SELECT COUNT(*) FROM customer_interactions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customer_interactions)) AS BIGINT)
UNION ALL
SELECT 'customer_interactions', 'future_dated', CAST(COUNT(*) FILTER (WHERE interaction_date > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM customer_interactions
UNION ALL
SELECT 'customer_interactions', 'unknown_customer', CAST(COUNT(*) AS BIGINT) FROM customer_interactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'engagement_analytics' AS table_name, 'null_key' AS check_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failing_rows FROM engagement_analytics
UNION ALL
SELECT 'engagement_analytics', 'repeated_row', CAST((SELECT COUNT(*) FROM engagement_analytics) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM engagement_analytics)) AS BIGINT)
UNION ALL
SELECT 'engagement_analytics', 'future_dated', CAST(COUNT(*) FILTER (WHERE activity_date > TIMESTAMP '2025-01-01 00:00:00') AS BIGINT) FROM engagement_analytics
UNION ALL
SELECT 'engagement_analytics', 'unknown_customer', CAST(COUNT(*) AS BIGINT) FROM engagement_analytics WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
