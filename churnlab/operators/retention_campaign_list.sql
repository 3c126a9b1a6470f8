-- High-risk customers ranked within their value segment, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH f AS ({plans/churn_feature_extract}),
best AS (SELECT model_name FROM ({operators/stored_score_leaderboard}) WHERE is_best),
called AS (SELECT customer_id, MAX(contact_date) AS last_contact_date FROM retention_contacts
           WHERE contact_date < DATE '2025-01-01' GROUP BY 1),
scores AS (SELECT customer_id, churn_probability FROM churn_scores SEMI JOIN best USING (model_name))
SELECT customer_value_segment,
       ROW_NUMBER() OVER (PARTITION BY customer_value_segment
                          ORDER BY churn_probability DESC, monthly_charges DESC, customer_id) AS campaign_rank,
       customer_id, churn_probability, monthly_charges, payment_risk_category, service_usage_category,
       competition_exposure, engagement_level, last_contact_date
FROM f JOIN scores USING (customer_id) LEFT JOIN called USING (customer_id)
WHERE COALESCE(churn, 0) = 0 AND churn_probability >= 0.7
