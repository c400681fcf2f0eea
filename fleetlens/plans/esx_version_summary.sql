WITH uh AS (SELECT * EXCLUDE (_rn) FROM (SELECT *,
    row_number() OVER (PARTITION BY lower(rtrim(HostName)) ORDER BY HostName ASC NULLS LAST,
    HostCluster ASC NULLS LAST, NumCPU ASC NULLS LAST, Manufacturer ASC NULLS LAST, Model ASC NULLS LAST,
    CpuNum ASC NULLS LAST, CpuCore ASC NULLS LAST, ESXVersion ASC NULLS LAST,
    MemoryMB ASC NULLS LAST) AS _rn FROM host_info) WHERE _rn = 1)
SELECT min(HostCluster) AS HostCluster, ESXVersion,
    count(*) AS hosts FROM uh GROUP BY lower(rtrim(HostCluster)), ESXVersion
