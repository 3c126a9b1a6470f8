-- Customer ids stored more than once, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS occurrences FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
