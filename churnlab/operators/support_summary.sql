-- Per-customer one-year ticket measures, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id,
       CAST(COUNT(ticket_id) AS BIGINT) AS total_support_tickets,
       CAST(CASE WHEN COUNT(date_diff('day', created_date, resolved_date)) > 0 THEN
           trunc(SUM(date_diff('day', created_date, resolved_date))
                 / COUNT(date_diff('day', created_date, resolved_date))) END AS BIGINT) AS avg_resolution_days,
       CAST(COUNT(*) FILTER (WHERE escalated = 1) AS BIGINT) AS escalated_tickets,
       CAST(SUM(satisfaction_rating) AS DOUBLE) / COUNT(satisfaction_rating) AS avg_satisfaction_score
FROM support_tickets
WHERE created_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
GROUP BY customer_id
