-- Per-customer one-year contact counts by type, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE interaction_type = 'Competitor Offer') AS BIGINT) AS competitor_offers_received,
       CAST(COUNT(*) FILTER (WHERE interaction_type = 'Price Inquiry') AS BIGINT) AS price_inquiries,
       CAST(COUNT(*) FILTER (WHERE interaction_type = 'Plan Change') AS BIGINT) AS plan_changes_last_year
FROM customer_interactions
WHERE interaction_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
GROUP BY customer_id
