-- Derived charge features per customer, written for DuckDB.
SELECT customer_id,
       CAST(monthly_charges * tenure_months AS DOUBLE) AS total_charges_estimated,
       CASE WHEN tenure_months + 1 <> 0 THEN CAST(monthly_charges AS DOUBLE) / CAST(tenure_months + 1 AS DOUBLE) END AS charges_per_tenure,
       CASE WHEN monthly_charges + 1 <> 0 THEN CAST(total_charges AS DOUBLE) / CAST(monthly_charges + 1 AS DOUBLE) END AS charges_ratio
FROM customers
