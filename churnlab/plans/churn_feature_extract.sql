-- The 50-column churn feature table at the clock 2025-01-01 00:00:00, written for DuckDB.
WITH base AS (
    SELECT * FROM customers
    WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 36 MONTH
),
u AS (
    SELECT customer_id,
           CAST(SUM(monthly_minutes) AS DOUBLE) / COUNT(monthly_minutes) AS avg_monthly_minutes,
           CAST(SUM(monthly_data_usage_gb) AS DOUBLE) / COUNT(monthly_data_usage_gb) AS avg_monthly_data_gb,
           CAST(SUM(monthly_sms_count) AS DOUBLE) / COUNT(monthly_sms_count) AS avg_monthly_sms,
           COUNT(DISTINCT service_call_id) AS total_service_calls
    FROM usage_data
    WHERE usage_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
    GROUP BY customer_id
),
p AS (
    SELECT customer_id,
           COUNT(*) FILTER (WHERE payment_status = 'Late') AS late_payments_count,
           AVG(CASE WHEN payment_status = 'Late' THEN days_late ELSE 0 END) AS avg_days_late,
           COUNT(*) FILTER (WHERE payment_status = 'Failed') AS payment_failures
    FROM payments
    WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 24 MONTH
    GROUP BY customer_id
),
s AS (
    SELECT customer_id,
           COUNT(ticket_id) AS total_tickets,
           CASE WHEN COUNT(date_diff('day', created_date, resolved_date)) > 0 THEN
               trunc(SUM(date_diff('day', created_date, resolved_date))
                     / COUNT(date_diff('day', created_date, resolved_date))) END AS avg_resolution_days,
           COUNT(*) FILTER (WHERE escalated = 1) AS escalated_tickets,
           CAST(SUM(satisfaction_rating) AS DOUBLE) / COUNT(satisfaction_rating) AS satisfaction_score
    FROM support_tickets
    WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
    GROUP BY customer_id
),
m AS (
    SELECT customer_id,
           COUNT(*) FILTER (WHERE interaction_type = 'Competitor Offer') AS competitor_offers_received,
           COUNT(*) FILTER (WHERE interaction_type = 'Price Inquiry') AS price_inquiries,
           COUNT(*) FILTER (WHERE interaction_type = 'Plan Change') AS plan_changes
    FROM customer_interactions
    WHERE interaction_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
    GROUP BY customer_id
),
e AS (
    SELECT customer_id,
           MAX(login_date) AS last_login_date,
           CAST(SUM(monthly_sessions) AS DOUBLE) / COUNT(monthly_sessions) AS monthly_app_sessions,
           CAST(SUM(features_used_count) AS DOUBLE) / COUNT(features_used_count) AS feature_usage_score
    FROM engagement_analytics
    WHERE activity_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 6 MONTH
    GROUP BY customer_id
)
SELECT
    b.customer_id, b.gender, b.age, b.senior_citizen, b.partner, b.dependents,
    b.tenure_months, b.phone_service, b.multiple_lines, b.internet_service,
    b.online_security, b.online_backup, b.device_protection, b.tech_support,
    b.streaming_tv, b.streaming_movies, b.contract_type, b.paperless_billing,
    b.payment_method, b.monthly_charges, b.total_charges,
    COALESCE(u.avg_monthly_minutes, 0) AS avg_monthly_minutes,
    COALESCE(u.avg_monthly_data_gb, 0) AS avg_monthly_data_gb,
    COALESCE(u.avg_monthly_sms, 0) AS avg_monthly_sms,
    CAST(COALESCE(u.total_service_calls, 0) AS BIGINT) AS total_service_calls,
    CASE WHEN u.avg_monthly_data_gb > 10 THEN 'Heavy'
         WHEN u.avg_monthly_data_gb > 2 THEN 'Medium' ELSE 'Light' END AS data_usage_category,
    CAST(COALESCE(p.late_payments_count, 0) AS BIGINT) AS late_payments_count,
    CAST(COALESCE(p.avg_days_late, 0) AS DOUBLE) AS avg_days_late,
    CAST(COALESCE(p.payment_failures, 0) AS BIGINT) AS payment_failures,
    CASE WHEN p.late_payments_count > 3 THEN 'High Risk'
         WHEN p.late_payments_count > 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS payment_risk_category,
    CAST(COALESCE(s.total_tickets, 0) AS BIGINT) AS total_support_tickets,
    CAST(COALESCE(s.avg_resolution_days, 0) AS BIGINT) AS avg_resolution_days,
    CAST(COALESCE(s.escalated_tickets, 0) AS BIGINT) AS escalated_tickets,
    COALESCE(s.satisfaction_score, 5) AS avg_satisfaction_score,
    CASE WHEN s.escalated_tickets > 2 THEN 'High Maintenance'
         WHEN s.total_tickets > 5 THEN 'Medium Maintenance' ELSE 'Low Maintenance' END AS service_usage_category,
    CAST(COALESCE(m.competitor_offers_received, 0) AS BIGINT) AS competitor_offers_received,
    CAST(COALESCE(m.price_inquiries, 0) AS BIGINT) AS price_inquiries,
    CAST(COALESCE(m.plan_changes, 0) AS BIGINT) AS plan_changes_last_year,
    CASE WHEN m.competitor_offers_received > 2 THEN 'High Competition Exposure'
         WHEN m.competitor_offers_received > 0 THEN 'Medium Competition Exposure'
         ELSE 'Low Competition Exposure' END AS competition_exposure,
    CAST(date_diff('day', e.last_login_date, DATE '2025-01-01') AS INTEGER) AS days_since_last_login,
    COALESCE(e.monthly_app_sessions, 0) AS avg_monthly_app_sessions,
    COALESCE(e.feature_usage_score, 0) AS feature_usage_score,
    CASE WHEN date_diff('day', e.last_login_date, DATE '2025-01-01') > 30 THEN 'Inactive'
         WHEN date_diff('day', e.last_login_date, DATE '2025-01-01') > 7 THEN 'Low Activity'
         ELSE 'Active' END AS engagement_level,
    CASE WHEN b.tenure_months <= 12 THEN 'New Customer'
         WHEN b.tenure_months <= 36 THEN 'Established Customer'
         ELSE 'Long-term Customer' END AS customer_lifetime_category,
    CASE WHEN b.monthly_charges < 50 THEN 'Low Value'
         WHEN b.monthly_charges < 100 THEN 'Medium Value' ELSE 'High Value' END AS customer_value_segment,
    CAST(b.monthly_charges * b.tenure_months AS DECIMAL(18,2)) AS lifetime_value,
    b.churn_flag AS churn,
    b.created_date, b.last_update_date,
    TIMESTAMP '2025-01-01 00:00:00' AS extraction_date
FROM base b
LEFT JOIN u ON b.customer_id = u.customer_id
LEFT JOIN p ON b.customer_id = p.customer_id
LEFT JOIN s ON b.customer_id = s.customer_id
LEFT JOIN m ON b.customer_id = m.customer_id
LEFT JOIN e ON b.customer_id = e.customer_id
WHERE b.monthly_charges IS NOT NULL AND b.total_charges IS NOT NULL AND b.tenure_months >= 1
ORDER BY b.customer_id
