-- Total, labelled and churned recent customers, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH t AS (SELECT COUNT(*) AS total, COUNT(churn_flag) AS labelled, COUNT(*) FILTER (WHERE churn_flag = 1) AS churned FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH)
SELECT 'Total Customers' AS metric, CAST(total AS BIGINT) AS count, '' AS percentage FROM t
UNION ALL
SELECT 'Customers with Churn Flag', CAST(labelled AS BIGINT), CAST(CAST(CASE WHEN total > 0 THEN (CAST(labelled AS BIGINT) * 20000 + total) // (2 * total) END / 100.0 AS DECIMAL(5,2)) AS VARCHAR) || '%' FROM t
UNION ALL
SELECT 'Churned Customers', CAST(churned AS BIGINT), CAST(CAST(CASE WHEN total > 0 THEN (CAST(churned AS BIGINT) * 20000 + total) // (2 * total) END / 100.0 AS DECIMAL(5,2)) AS VARCHAR) || '%' FROM t
