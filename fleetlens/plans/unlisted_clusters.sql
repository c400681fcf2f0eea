WITH u AS (SELECT lower(rtrim(HostCluster)) AS k, HostCluster AS s, 1 AS h,
    0 AS v FROM host_info WHERE HostCluster IS NOT NULL UNION ALL SELECT lower(rtrim(Cluster)), Cluster, 0,
    1 FROM vm_info WHERE Cluster IS NOT NULL)
SELECT min(s) AS cluster, CAST(sum(h) AS BIGINT) AS host_rows,
    CAST(sum(v) AS BIGINT) AS vm_rows FROM u WHERE k NOT IN (SELECT lower(rtrim(Name)) FROM cluster_info WHERE Name IS NOT NULL) GROUP BY k
