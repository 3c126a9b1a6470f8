-- Recent complete customers, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id, tenure_months, monthly_charges, total_charges, churn_flag FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH AND monthly_charges IS NOT NULL AND total_charges IS NOT NULL AND tenure_months >= 1
