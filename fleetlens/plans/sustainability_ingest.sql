SELECT DISTINCT * FROM sustainability_readings WHERE resource_name IS NOT NULL AND energy_kwh IS NOT NULL AND energy_kwh >= 0
