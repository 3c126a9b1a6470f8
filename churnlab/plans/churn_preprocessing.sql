-- Customer table filled and coded for modelling, written for DuckDB.
WITH f AS (SELECT customer_id, COALESCE(gender, (SELECT v FROM (SELECT gender AS v, COUNT(*) AS n FROM customers WHERE gender IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS gender, COALESCE(partner, (SELECT v FROM (SELECT partner AS v, COUNT(*) AS n FROM customers WHERE partner IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS partner, COALESCE(dependents, (SELECT v FROM (SELECT dependents AS v, COUNT(*) AS n FROM customers WHERE dependents IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS dependents, COALESCE(phone_service, (SELECT v FROM (SELECT phone_service AS v, COUNT(*) AS n FROM customers WHERE phone_service IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS phone_service, COALESCE(multiple_lines, (SELECT v FROM (SELECT multiple_lines AS v, COUNT(*) AS n FROM customers WHERE multiple_lines IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS multiple_lines, COALESCE(internet_service, (SELECT v FROM (SELECT internet_service AS v, COUNT(*) AS n FROM customers WHERE internet_service IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS internet_service, COALESCE(online_security, (SELECT v FROM (SELECT online_security AS v, COUNT(*) AS n FROM customers WHERE online_security IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS online_security, COALESCE(online_backup, (SELECT v FROM (SELECT online_backup AS v, COUNT(*) AS n FROM customers WHERE online_backup IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS online_backup, COALESCE(device_protection, (SELECT v FROM (SELECT device_protection AS v, COUNT(*) AS n FROM customers WHERE device_protection IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS device_protection, COALESCE(tech_support, (SELECT v FROM (SELECT tech_support AS v, COUNT(*) AS n FROM customers WHERE tech_support IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS tech_support, COALESCE(streaming_tv, (SELECT v FROM (SELECT streaming_tv AS v, COUNT(*) AS n FROM customers WHERE streaming_tv IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS streaming_tv, COALESCE(streaming_movies, (SELECT v FROM (SELECT streaming_movies AS v, COUNT(*) AS n FROM customers WHERE streaming_movies IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS streaming_movies, COALESCE(contract_type, (SELECT v FROM (SELECT contract_type AS v, COUNT(*) AS n FROM customers WHERE contract_type IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS contract_type, COALESCE(paperless_billing, (SELECT v FROM (SELECT paperless_billing AS v, COUNT(*) AS n FROM customers WHERE paperless_billing IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS paperless_billing, COALESCE(payment_method, (SELECT v FROM (SELECT payment_method AS v, COUNT(*) AS n FROM customers WHERE payment_method IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)) AS payment_method FROM customers),
d_gender AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT gender AS v FROM f WHERE gender IS NOT NULL)),
d_partner AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT partner AS v FROM f WHERE partner IS NOT NULL)),
d_dependents AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT dependents AS v FROM f WHERE dependents IS NOT NULL)),
d_phone_service AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT phone_service AS v FROM f WHERE phone_service IS NOT NULL)),
d_multiple_lines AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT multiple_lines AS v FROM f WHERE multiple_lines IS NOT NULL)),
d_internet_service AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT internet_service AS v FROM f WHERE internet_service IS NOT NULL)),
d_online_security AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT online_security AS v FROM f WHERE online_security IS NOT NULL)),
d_online_backup AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT online_backup AS v FROM f WHERE online_backup IS NOT NULL)),
d_device_protection AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT device_protection AS v FROM f WHERE device_protection IS NOT NULL)),
d_tech_support AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT tech_support AS v FROM f WHERE tech_support IS NOT NULL)),
d_streaming_tv AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT streaming_tv AS v FROM f WHERE streaming_tv IS NOT NULL)),
d_streaming_movies AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT streaming_movies AS v FROM f WHERE streaming_movies IS NOT NULL)),
d_contract_type AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT contract_type AS v FROM f WHERE contract_type IS NOT NULL)),
d_paperless_billing AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT paperless_billing AS v FROM f WHERE paperless_billing IS NOT NULL)),
d_payment_method AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT payment_method AS v FROM f WHERE payment_method IS NOT NULL))
SELECT c.customer_id,
       COALESCE(CAST(c.age AS DOUBLE), (SELECT quantile_cont(CAST(age AS DOUBLE), 0.5) FROM customers)) AS age,
       COALESCE(CAST(c.senior_citizen AS DOUBLE), (SELECT quantile_cont(CAST(senior_citizen AS DOUBLE), 0.5) FROM customers)) AS senior_citizen,
       COALESCE(CAST(c.tenure_months AS DOUBLE), (SELECT quantile_cont(CAST(tenure_months AS DOUBLE), 0.5) FROM customers)) AS tenure_months,
       COALESCE(CAST(c.monthly_charges AS DOUBLE), (SELECT quantile_cont(CAST(monthly_charges AS DOUBLE), 0.5) FROM customers)) AS monthly_charges,
       COALESCE(CAST(c.total_charges AS DOUBLE), (SELECT quantile_cont(CAST(total_charges AS DOUBLE), 0.5) FROM customers)) AS total_charges,
       CAST(d_gender.code AS INTEGER) AS gender,
       CAST(d_partner.code AS INTEGER) AS partner,
       CAST(d_dependents.code AS INTEGER) AS dependents,
       CAST(d_phone_service.code AS INTEGER) AS phone_service,
       CAST(d_multiple_lines.code AS INTEGER) AS multiple_lines,
       CAST(d_internet_service.code AS INTEGER) AS internet_service,
       CAST(d_online_security.code AS INTEGER) AS online_security,
       CAST(d_online_backup.code AS INTEGER) AS online_backup,
       CAST(d_device_protection.code AS INTEGER) AS device_protection,
       CAST(d_tech_support.code AS INTEGER) AS tech_support,
       CAST(d_streaming_tv.code AS INTEGER) AS streaming_tv,
       CAST(d_streaming_movies.code AS INTEGER) AS streaming_movies,
       CAST(d_contract_type.code AS INTEGER) AS contract_type,
       CAST(d_paperless_billing.code AS INTEGER) AS paperless_billing,
       CAST(d_payment_method.code AS INTEGER) AS payment_method,
       c.churn_flag, c.created_date, c.last_update_date
FROM customers c JOIN f ON c.customer_id = f.customer_id
LEFT JOIN d_gender ON f.gender = d_gender.v
LEFT JOIN d_partner ON f.partner = d_partner.v
LEFT JOIN d_dependents ON f.dependents = d_dependents.v
LEFT JOIN d_phone_service ON f.phone_service = d_phone_service.v
LEFT JOIN d_multiple_lines ON f.multiple_lines = d_multiple_lines.v
LEFT JOIN d_internet_service ON f.internet_service = d_internet_service.v
LEFT JOIN d_online_security ON f.online_security = d_online_security.v
LEFT JOIN d_online_backup ON f.online_backup = d_online_backup.v
LEFT JOIN d_device_protection ON f.device_protection = d_device_protection.v
LEFT JOIN d_tech_support ON f.tech_support = d_tech_support.v
LEFT JOIN d_streaming_tv ON f.streaming_tv = d_streaming_tv.v
LEFT JOIN d_streaming_movies ON f.streaming_movies = d_streaming_movies.v
LEFT JOIN d_contract_type ON f.contract_type = d_contract_type.v
LEFT JOIN d_paperless_billing ON f.paperless_billing = d_paperless_billing.v
LEFT JOIN d_payment_method ON f.payment_method = d_payment_method.v
