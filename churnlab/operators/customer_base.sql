-- Customers created in the last three years, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id, gender, age, senior_citizen, partner, dependents, tenure_months, phone_service, multiple_lines, internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract_type, paperless_billing, payment_method, monthly_charges, total_charges, churn_flag, created_date, last_update_date FROM customers WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH
