-- Tenure band per customer with its code among the bands present, written for DuckDB.
WITH g AS (
    SELECT customer_id, CASE WHEN tenure_months > 0 AND tenure_months <= 12 THEN '0-1 year' WHEN tenure_months > 12 AND tenure_months <= 24 THEN '1-2 years'
        WHEN tenure_months > 24 AND tenure_months <= 48 THEN '2-4 years' WHEN tenure_months > 48 AND tenure_months <= 72 THEN '4-6 years'
        WHEN tenure_months > 72 THEN '6+ years' END AS tenure_group
    FROM customers),
p AS (SELECT tenure_group, ROW_NUMBER() OVER (ORDER BY tenure_group) - 1 AS code
      FROM (SELECT DISTINCT tenure_group FROM g WHERE tenure_group IS NOT NULL)),
k AS (SELECT COUNT(*) AS k FROM p)
SELECT g.customer_id, g.tenure_group, CAST(COALESCE(p.code, k.k) AS INTEGER) AS tenure_group_code
FROM g LEFT JOIN p ON g.tenure_group = p.tenure_group CROSS JOIN k
