-- Code dictionary of the mode-filled text attributes, written for DuckDB.
WITH f AS (SELECT customer_id,
       COALESCE(gender, (SELECT v FROM (SELECT gender AS v, COUNT(*) AS n FROM customers WHERE gender IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS gender,
       COALESCE(partner, (SELECT v FROM (SELECT partner AS v, COUNT(*) AS n FROM customers WHERE partner IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS partner,
       COALESCE(dependents, (SELECT v FROM (SELECT dependents AS v, COUNT(*) AS n FROM customers WHERE dependents IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS dependents,
       COALESCE(phone_service, (SELECT v FROM (SELECT phone_service AS v, COUNT(*) AS n FROM customers WHERE phone_service IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS phone_service,
       COALESCE(multiple_lines, (SELECT v FROM (SELECT multiple_lines AS v, COUNT(*) AS n FROM customers WHERE multiple_lines IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS multiple_lines,
       COALESCE(internet_service, (SELECT v FROM (SELECT internet_service AS v, COUNT(*) AS n FROM customers WHERE internet_service IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS internet_service,
       COALESCE(online_security, (SELECT v FROM (SELECT online_security AS v, COUNT(*) AS n FROM customers WHERE online_security IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS online_security,
       COALESCE(online_backup, (SELECT v FROM (SELECT online_backup AS v, COUNT(*) AS n FROM customers WHERE online_backup IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS online_backup,
       COALESCE(device_protection, (SELECT v FROM (SELECT device_protection AS v, COUNT(*) AS n FROM customers WHERE device_protection IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS device_protection,
       COALESCE(tech_support, (SELECT v FROM (SELECT tech_support AS v, COUNT(*) AS n FROM customers WHERE tech_support IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS tech_support,
       COALESCE(streaming_tv, (SELECT v FROM (SELECT streaming_tv AS v, COUNT(*) AS n FROM customers WHERE streaming_tv IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS streaming_tv,
       COALESCE(streaming_movies, (SELECT v FROM (SELECT streaming_movies AS v, COUNT(*) AS n FROM customers WHERE streaming_movies IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS streaming_movies,
       COALESCE(contract_type, (SELECT v FROM (SELECT contract_type AS v, COUNT(*) AS n FROM customers WHERE contract_type IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS contract_type,
       COALESCE(paperless_billing, (SELECT v FROM (SELECT paperless_billing AS v, COUNT(*) AS n FROM customers WHERE paperless_billing IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS paperless_billing,
       COALESCE(payment_method, (SELECT v FROM (SELECT payment_method AS v, COUNT(*) AS n FROM customers WHERE payment_method IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS payment_method
FROM customers)
SELECT 'gender' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT gender AS v FROM f WHERE gender IS NOT NULL)
UNION ALL
SELECT 'partner' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT partner AS v FROM f WHERE partner IS NOT NULL)
UNION ALL
SELECT 'dependents' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT dependents AS v FROM f WHERE dependents IS NOT NULL)
UNION ALL
SELECT 'phone_service' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT phone_service AS v FROM f WHERE phone_service IS NOT NULL)
UNION ALL
SELECT 'multiple_lines' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT multiple_lines AS v FROM f WHERE multiple_lines IS NOT NULL)
UNION ALL
SELECT 'internet_service' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT internet_service AS v FROM f WHERE internet_service IS NOT NULL)
UNION ALL
SELECT 'online_security' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT online_security AS v FROM f WHERE online_security IS NOT NULL)
UNION ALL
SELECT 'online_backup' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT online_backup AS v FROM f WHERE online_backup IS NOT NULL)
UNION ALL
SELECT 'device_protection' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT device_protection AS v FROM f WHERE device_protection IS NOT NULL)
UNION ALL
SELECT 'tech_support' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT tech_support AS v FROM f WHERE tech_support IS NOT NULL)
UNION ALL
SELECT 'streaming_tv' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT streaming_tv AS v FROM f WHERE streaming_tv IS NOT NULL)
UNION ALL
SELECT 'streaming_movies' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT streaming_movies AS v FROM f WHERE streaming_movies IS NOT NULL)
UNION ALL
SELECT 'contract_type' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT contract_type AS v FROM f WHERE contract_type IS NOT NULL)
UNION ALL
SELECT 'paperless_billing' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT paperless_billing AS v FROM f WHERE paperless_billing IS NOT NULL)
UNION ALL
SELECT 'payment_method' AS column_name, v AS value, CAST(ROW_NUMBER() OVER (ORDER BY v) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT payment_method AS v FROM f WHERE payment_method IS NOT NULL)
