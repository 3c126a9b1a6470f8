-- Cohorts of up to three attributes that churn at 70 percent or more, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH people AS (
    SELECT c.*, CASE WHEN tenure_months <= 12 THEN 'New Customer' WHEN tenure_months <= 36 THEN 'Established Customer'
                     ELSE 'Long-term Customer' END AS customer_lifetime_category,
           CASE WHEN monthly_charges < 50 THEN 'Low Value' WHEN monthly_charges < 100 THEN 'Medium Value'
                ELSE 'High Value' END AS customer_value_segment
    FROM customers c SEMI JOIN ({operators/complete_records}) r USING (customer_id)
    WHERE churn_flag IS NOT NULL),
items AS (
    SELECT customer_id, churn_flag, name, name || '=' || value AS item
    FROM (UNPIVOT people ON gender, partner, dependents, phone_service, multiple_lines, internet_service,
          online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies,
          contract_type, paperless_billing, payment_method, customer_lifetime_category, customer_value_segment
          INTO NAME name VALUE value)),
cohorts AS (
    SELECT item AS cohort, 1 AS attributes, churn_flag FROM items
    UNION ALL
    SELECT a.item || ' & ' || b.item, 2, a.churn_flag
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.name < b.name
    UNION ALL
    SELECT a.item || ' & ' || b.item || ' & ' || c.item, 3, a.churn_flag
    FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.name < b.name
    JOIN items c ON a.customer_id = c.customer_id AND b.name < c.name),
counts AS (SELECT cohort, attributes, COUNT(*) AS n, COUNT(*) FILTER (WHERE churn_flag = 1) AS gone
           FROM cohorts GROUP BY 1, 2)
SELECT cohort, attributes, n AS customers, gone AS churned,
       CAST((gone * 20000 + n) // (2 * n) / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent
FROM counts WHERE 100 * n >= (SELECT COUNT(*) FROM people) AND 100 * gone >= 70 * n
