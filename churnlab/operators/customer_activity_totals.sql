-- Cleaned rows per customer and fact table, written for DuckDB.
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
u AS (SELECT customer_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM usage_data) GROUP BY 1),
e AS (SELECT customer_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM engagement_analytics) GROUP BY 1),
p AS (
    SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'late') AS late,
           COUNT(*) FILTER (WHERE status = 'failed') AS failed
    FROM (SELECT DISTINCT * REPLACE (lower(payment_status) AS payment_status),
                 lower(trim(payment_status, E' \t\n\r')) AS status FROM payments)
    GROUP BY 1),
t AS (
    SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE escalated) AS escalated
    FROM (SELECT customer_id, ticket_id, COALESCE(bool_or(escalated = 1), FALSE) AS escalated
          FROM support_tickets GROUP BY 1, 2)
    GROUP BY 1),
i AS (
    SELECT customer_id, COUNT(*) FILTER (WHERE kind = 'competitor offer') AS offers,
           COUNT(*) FILTER (WHERE kind = 'price inquiry') AS inquiries,
           COUNT(*) FILTER (WHERE kind = 'plan change') AS changes
    FROM (SELECT DISTINCT *, lower(trim(regexp_replace(interaction_type, '\s+', ' ', 'g'))) AS kind
          FROM customer_interactions)
    GROUP BY 1)
SELECT customer_id, CAST(COALESCE(u.n, 0) AS BIGINT) AS usage_records, CAST(COALESCE(p.n, 0) AS BIGINT) AS payments,
       CAST(COALESCE(p.late, 0) AS BIGINT) AS late_payments, CAST(COALESCE(p.failed, 0) AS BIGINT) AS payment_failures,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS support_tickets, CAST(COALESCE(t.escalated, 0) AS BIGINT) AS escalated_tickets,
       CAST(COALESCE(i.offers, 0) AS BIGINT) AS competitor_offers, CAST(COALESCE(i.inquiries, 0) AS BIGINT) AS price_inquiries,
       CAST(COALESCE(i.changes, 0) AS BIGINT) AS plan_changes, CAST(COALESCE(e.n, 0) AS BIGINT) AS activity_records
FROM known LEFT JOIN u USING (customer_id) LEFT JOIN p USING (customer_id) LEFT JOIN t USING (customer_id)
LEFT JOIN i USING (customer_id) LEFT JOIN e USING (customer_id)
