-- Missing values per customer column, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT column_name, missing_count FROM (
SELECT 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'gender' AS column_name, CAST(COUNT(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'age' AS column_name, CAST(COUNT(*) FILTER (WHERE age IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'senior_citizen' AS column_name, CAST(COUNT(*) FILTER (WHERE senior_citizen IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'partner' AS column_name, CAST(COUNT(*) FILTER (WHERE partner IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'dependents' AS column_name, CAST(COUNT(*) FILTER (WHERE dependents IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'tenure_months' AS column_name, CAST(COUNT(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'phone_service' AS column_name, CAST(COUNT(*) FILTER (WHERE phone_service IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'multiple_lines' AS column_name, CAST(COUNT(*) FILTER (WHERE multiple_lines IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'internet_service' AS column_name, CAST(COUNT(*) FILTER (WHERE internet_service IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'online_security' AS column_name, CAST(COUNT(*) FILTER (WHERE online_security IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'online_backup' AS column_name, CAST(COUNT(*) FILTER (WHERE online_backup IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'device_protection' AS column_name, CAST(COUNT(*) FILTER (WHERE device_protection IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'tech_support' AS column_name, CAST(COUNT(*) FILTER (WHERE tech_support IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'streaming_tv' AS column_name, CAST(COUNT(*) FILTER (WHERE streaming_tv IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'streaming_movies' AS column_name, CAST(COUNT(*) FILTER (WHERE streaming_movies IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'contract_type' AS column_name, CAST(COUNT(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'paperless_billing' AS column_name, CAST(COUNT(*) FILTER (WHERE paperless_billing IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'payment_method' AS column_name, CAST(COUNT(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'monthly_charges' AS column_name, CAST(COUNT(*) FILTER (WHERE monthly_charges IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'total_charges' AS column_name, CAST(COUNT(*) FILTER (WHERE total_charges IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'churn_flag' AS column_name, CAST(COUNT(*) FILTER (WHERE churn_flag IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'created_date' AS column_name, CAST(COUNT(*) FILTER (WHERE created_date IS NULL) AS BIGINT) AS missing_count FROM customers
UNION ALL
SELECT 'last_update_date' AS column_name, CAST(COUNT(*) FILTER (WHERE last_update_date IS NULL) AS BIGINT) AS missing_count FROM customers
) WHERE missing_count > 0
