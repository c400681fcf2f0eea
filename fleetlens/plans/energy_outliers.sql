WITH clean AS (
    SELECT DISTINCT reading_id, resource_name, reading_time, energy_kwh, source_system, lower(rtrim(resource_name, ' ')) AS resource
    FROM sustainability_readings WHERE resource_name IS NOT NULL AND energy_kwh >= 0),
usual AS (
    SELECT resource, energy_kwh AS usual_kwh, n
    FROM (SELECT resource, energy_kwh, row_number() OVER (PARTITION BY resource ORDER BY energy_kwh) AS place, count(*) OVER (PARTITION BY resource) AS n
          FROM clean WHERE isfinite(energy_kwh))
    WHERE place = (n + 1) // 2),
spread AS (
    SELECT resource, distance AS spread_kwh
    FROM (SELECT c.resource, abs(c.energy_kwh - u.usual_kwh) AS distance, row_number() OVER (PARTITION BY c.resource ORDER BY abs(c.energy_kwh - u.usual_kwh)) AS place, u.n
          FROM clean c JOIN usual u ON u.resource = c.resource WHERE isfinite(c.energy_kwh))
    WHERE place = (n + 1) // 2)
SELECT c.reading_id, c.resource_name, c.reading_time, c.energy_kwh, c.source_system, u.usual_kwh, s.spread_kwh
FROM clean c LEFT JOIN usual u ON u.resource = c.resource LEFT JOIN spread s ON s.resource = c.resource
WHERE NOT isfinite(c.energy_kwh) OR (u.n >= 20 AND abs(c.energy_kwh - u.usual_kwh) > 6 * s.spread_kwh)
