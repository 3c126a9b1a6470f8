-- Summary statistics per numeric customer column, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT 'customer_id' AS column_name, CAST(COUNT(customer_id) AS BIGINT) AS count, CAST(SUM(customer_id) AS DOUBLE) / NULLIF(COUNT(customer_id), 0) AS mean, stddev_samp(CAST(customer_id AS DOUBLE)) AS std, CAST(MIN(customer_id) AS DOUBLE) AS min, quantile_cont(CAST(customer_id AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(customer_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_id AS DOUBLE), 0.75) AS p75, CAST(MAX(customer_id) AS DOUBLE) AS max FROM customers
UNION ALL
SELECT 'age' AS column_name, CAST(COUNT(age) AS BIGINT) AS count, CAST(SUM(age) AS DOUBLE) / NULLIF(COUNT(age), 0) AS mean, stddev_samp(CAST(age AS DOUBLE)) AS std, CAST(MIN(age) AS DOUBLE) AS min, quantile_cont(CAST(age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(age AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(age AS DOUBLE), 0.75) AS p75, CAST(MAX(age) AS DOUBLE) AS max FROM customers
UNION ALL
SELECT 'senior_citizen' AS column_name, CAST(COUNT(senior_citizen) AS BIGINT) AS count, CAST(SUM(senior_citizen) AS DOUBLE) / NULLIF(COUNT(senior_citizen), 0) AS mean, stddev_samp(CAST(senior_citizen AS DOUBLE)) AS std, CAST(MIN(senior_citizen) AS DOUBLE) AS min, quantile_cont(CAST(senior_citizen AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(senior_citizen AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(senior_citizen AS DOUBLE), 0.75) AS p75, CAST(MAX(senior_citizen) AS DOUBLE) AS max FROM customers
UNION ALL
SELECT 'tenure_months' AS column_name, CAST(COUNT(tenure_months) AS BIGINT) AS count, CAST(SUM(tenure_months) AS DOUBLE) / NULLIF(COUNT(tenure_months), 0) AS mean, stddev_samp(CAST(tenure_months AS DOUBLE)) AS std, CAST(MIN(tenure_months) AS DOUBLE) AS min, quantile_cont(CAST(tenure_months AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(tenure_months AS DOUBLE), 0.75) AS p75, CAST(MAX(tenure_months) AS DOUBLE) AS max FROM customers
UNION ALL
SELECT 'monthly_charges' AS column_name, CAST(COUNT(monthly_charges) AS BIGINT) AS count, CAST(SUM(monthly_charges) AS DOUBLE) / NULLIF(COUNT(monthly_charges), 0) AS mean, stddev_samp(CAST(monthly_charges AS DOUBLE)) AS std, CAST(MIN(monthly_charges) AS DOUBLE) AS min, quantile_cont(CAST(monthly_charges AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(monthly_charges AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(monthly_charges AS DOUBLE), 0.75) AS p75, CAST(MAX(monthly_charges) AS DOUBLE) AS max FROM customers
UNION ALL
SELECT 'total_charges' AS column_name, CAST(COUNT(total_charges) AS BIGINT) AS count, CAST(SUM(total_charges) AS DOUBLE) / NULLIF(COUNT(total_charges), 0) AS mean, stddev_samp(CAST(total_charges AS DOUBLE)) AS std, CAST(MIN(total_charges) AS DOUBLE) AS min, quantile_cont(CAST(total_charges AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total_charges AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(total_charges AS DOUBLE), 0.75) AS p75, CAST(MAX(total_charges) AS DOUBLE) AS max FROM customers
UNION ALL
SELECT 'churn_flag' AS column_name, CAST(COUNT(churn_flag) AS BIGINT) AS count, CAST(SUM(churn_flag) AS DOUBLE) / NULLIF(COUNT(churn_flag), 0) AS mean, stddev_samp(CAST(churn_flag AS DOUBLE)) AS std, CAST(MIN(churn_flag) AS DOUBLE) AS min, quantile_cont(CAST(churn_flag AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(churn_flag AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(churn_flag AS DOUBLE), 0.75) AS p75, CAST(MAX(churn_flag) AS DOUBLE) AS max FROM customers
