SELECT source_system, count(*) AS readings,
    count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(reading_time)) / 3600000000.0 > 24) AS late,
    max((epoch_us(ingested_at) - epoch_us(reading_time)) / 3600000000.0) AS max_delay_hours FROM sustainability_readings GROUP BY 1
