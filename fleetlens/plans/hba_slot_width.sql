SELECT CAST(coalesce(max(n), 0) AS BIGINT) AS slots FROM (SELECT HostName,
    count(*) AS n FROM host_hba WHERE Device IS NOT NULL OR WorldwideName IS NOT NULL OR Status IS NOT NULL GROUP BY 1)
