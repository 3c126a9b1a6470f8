-- Churn label as 0/1 codes by sorted value, written for DuckDB.
SELECT customer_id, CAST(CASE WHEN churn_flag = (SELECT MIN(churn_flag) FROM customers) THEN 0
                              WHEN churn_flag = (SELECT MAX(churn_flag) FROM customers) THEN 1 END AS INTEGER) AS label
FROM customers
