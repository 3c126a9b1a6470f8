-- Churn breakdown by contract, payment method and internet service, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT 'Contract Type' AS feature, contract_type AS value, CAST(COUNT(*) AS BIGINT) AS customer_count, CAST(SUM(churn_flag) AS BIGINT) AS churned_count, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(SUM(churn_flag) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH GROUP BY contract_type
UNION ALL
SELECT 'Payment Method' AS feature, payment_method AS value, CAST(COUNT(*) AS BIGINT) AS customer_count, CAST(SUM(churn_flag) AS BIGINT) AS churned_count, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(SUM(churn_flag) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH GROUP BY payment_method
UNION ALL
SELECT 'Internet Service' AS feature, internet_service AS value, CAST(COUNT(*) AS BIGINT) AS customer_count, CAST(SUM(churn_flag) AS BIGINT) AS churned_count, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(SUM(churn_flag) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH GROUP BY internet_service
