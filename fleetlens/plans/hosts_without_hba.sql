SELECT min(HostName) AS HostName,
    count(*) AS host_rows FROM host_info WHERE lower(rtrim(HostName)) NOT IN (SELECT lower(rtrim(HostName)) FROM host_hba WHERE HostName IS NOT NULL) GROUP BY lower(rtrim(HostName))
