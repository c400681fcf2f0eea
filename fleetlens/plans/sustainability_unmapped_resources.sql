SELECT min(resource_name) AS resource_name, count(*) AS readings,
    sum(energy_kwh) AS energy_kwh FROM sustainability_readings WHERE resource_name IS NULL OR lower(rtrim(resource_name)) NOT IN (SELECT lower(rtrim(name)) FROM ci_inventory WHERE name IS NOT NULL) GROUP BY lower(rtrim(resource_name))
