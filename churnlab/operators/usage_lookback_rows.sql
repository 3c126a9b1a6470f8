-- Usage rows in the twelve-month look-back, written for DuckDB at the clock 2025-01-01 00:00:00.
SELECT * FROM usage_data WHERE usage_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 12 MONTH
