-- Per labelled stored score: actual, predicted, probability and band, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH scored AS (
    SELECT s.customer_id, s.model_name, c.churn_flag AS actual, s.predicted_churn, s.churn_probability
    FROM churn_scores s JOIN customers c ON s.customer_id = c.customer_id
    WHERE s.churn_probability IS NOT NULL AND c.churn_flag IS NOT NULL
)
SELECT customer_id, model_name, CAST(actual AS INTEGER) AS actual_churn, CAST(predicted_churn AS INTEGER) AS predicted_churn, churn_probability, CASE WHEN churn_probability > 0 AND churn_probability <= 0.3 THEN 'Low' WHEN churn_probability > 0.3 AND churn_probability <= 0.7 THEN 'Medium' WHEN churn_probability > 0.7 AND churn_probability <= 1 THEN 'High' END AS risk_category FROM scored
