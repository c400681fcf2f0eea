WITH clean AS (SELECT DISTINCT * FROM sustainability_readings WHERE resource_name IS NOT NULL AND energy_kwh IS NOT NULL AND energy_kwh >= 0),
d AS (SELECT lower(rtrim(resource_name)) AS rk, CAST(reading_time AS DATE) AS day, min(resource_name) AS nm,
    count(DISTINCT hour(reading_time)) AS hours FROM clean GROUP BY 1, 2)
SELECT min(nm) AS resource_name, min(day) AS first_day, max(day) AS last_day, count(*) AS days_reporting,
    CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS missing_days,
    count(*) FILTER (WHERE hours < 24) AS partial_days FROM d GROUP BY rk
