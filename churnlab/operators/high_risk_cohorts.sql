-- Contract and short-tenure cohorts with mean gradient-boosting score of at least 0.7, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT c.contract_type, (c.tenure_months <= 12) AS short_tenure, CAST(COUNT(*) AS BIGINT) AS customers,
       AVG(s.churn_probability) AS mean_probability, AVG(CAST(c.churn_flag AS DOUBLE)) AS observed_churn_rate
FROM churn_scores s JOIN customers c ON s.customer_id = c.customer_id
WHERE s.model_name = 'gradient_boosting' AND s.churn_probability IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 1 AND AVG(s.churn_probability) >= 0.7
ORDER BY mean_probability DESC
