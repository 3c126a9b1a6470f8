-- Row and column counts of the customer table, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, CAST(24 AS INTEGER) AS column_count FROM customers
