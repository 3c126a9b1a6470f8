-- Customers and churners per band value of the feature table, written for DuckDB at the clock 2025-01-01 00:00:00.
WITH f AS ({plans/churn_feature_extract})
SELECT 'data_usage_category' AS band_column, data_usage_category AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY data_usage_category
UNION ALL
SELECT 'payment_risk_category' AS band_column, payment_risk_category AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY payment_risk_category
UNION ALL
SELECT 'service_usage_category' AS band_column, service_usage_category AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY service_usage_category
UNION ALL
SELECT 'competition_exposure' AS band_column, competition_exposure AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY competition_exposure
UNION ALL
SELECT 'engagement_level' AS band_column, engagement_level AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY engagement_level
UNION ALL
SELECT 'customer_lifetime_category' AS band_column, customer_lifetime_category AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY customer_lifetime_category
UNION ALL
SELECT 'customer_value_segment' AS band_column, customer_value_segment AS band, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) AS churned, CAST(CASE WHEN COUNT(*) > 0 THEN (CAST(COUNT(*) FILTER (WHERE churn = 1) AS BIGINT) * 20000 + COUNT(*)) // (2 * COUNT(*)) END / 100.0 AS DECIMAL(5,2)) AS churn_rate_percent FROM f GROUP BY customer_value_segment
