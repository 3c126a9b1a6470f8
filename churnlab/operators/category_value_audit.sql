-- Stored spellings of matched categories and their canonical values, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH canon(column_name, canonical) AS (VALUES
    ('customers.contract_type', 'Month-to-month'),
    ('customers.contract_type', 'One year'),
    ('customers.contract_type', 'Two year'),
    ('customers.payment_method', 'Bank transfer'),
    ('customers.payment_method', 'Credit card'),
    ('customers.payment_method', 'Electronic check'),
    ('customers.payment_method', 'Mailed check'),
    ('customers.internet_service', 'DSL'),
    ('customers.internet_service', 'Fiber optic'),
    ('customers.internet_service', 'No'),
    ('payments.payment_status', 'Paid'),
    ('payments.payment_status', 'Late'),
    ('payments.payment_status', 'Failed'),
    ('customer_interactions.interaction_type', 'Competitor Offer'),
    ('customer_interactions.interaction_type', 'Price Inquiry'),
    ('customer_interactions.interaction_type', 'Plan Change')),
v AS (SELECT 'customers.contract_type' AS column_name, contract_type AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM customers GROUP BY contract_type UNION ALL SELECT 'customers.payment_method' AS column_name, payment_method AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM customers GROUP BY payment_method UNION ALL SELECT 'customers.internet_service' AS column_name, internet_service AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM customers GROUP BY internet_service UNION ALL SELECT 'payments.payment_status' AS column_name, payment_status AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM payments GROUP BY payment_status UNION ALL SELECT 'customer_interactions.interaction_type' AS column_name, interaction_type AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM customer_interactions GROUP BY interaction_type)
SELECT v.column_name, v.value, v.rows, k.canonical, COALESCE(v.value = k.canonical, FALSE) AS exact
FROM v LEFT JOIN canon k ON v.column_name = k.column_name
 AND lower(regexp_replace(regexp_replace(v.value, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) = lower(k.canonical)
