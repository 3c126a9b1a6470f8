-- Numeric customer attributes with NULLs replaced by exact medians, written for DuckDB.
SELECT customer_id,
       COALESCE(CAST(age AS DOUBLE), (SELECT quantile_cont(CAST(age AS DOUBLE), 0.5) FROM customers)) AS age,
       COALESCE(CAST(senior_citizen AS DOUBLE), (SELECT quantile_cont(CAST(senior_citizen AS DOUBLE), 0.5) FROM customers)) AS senior_citizen,
       COALESCE(CAST(tenure_months AS DOUBLE), (SELECT quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) FROM customers)) AS tenure_months,
       COALESCE(CAST(monthly_charges AS DOUBLE), (SELECT quantile_cont(CAST(monthly_charges AS DOUBLE), 0.5) FROM customers)) AS monthly_charges,
       COALESCE(CAST(total_charges AS DOUBLE), (SELECT quantile_cont(CAST(total_charges AS DOUBLE), 0.5) FROM customers)) AS total_charges
FROM customers
