SELECT HostName, count(*) AS adapters, count(*) FILTER (WHERE lower(Status) = 'online') AS online,
    count(*) FILTER (WHERE lower(Status) = 'offline') AS offline,
    count(*) FILTER (WHERE Status IS NULL OR lower(Status) NOT IN ('online',
    'offline')) AS other FROM host_hba WHERE Device IS NOT NULL OR WorldwideName IS NOT NULL OR Status IS NOT NULL GROUP BY HostName
