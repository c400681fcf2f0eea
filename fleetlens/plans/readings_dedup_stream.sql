SELECT DISTINCT * FROM sustainability_readings
