WITH uniq AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ServerName)),
    lower(rtrim(AppName)), lower(rtrim(ServiceName)) ORDER BY ServiceSysID ASC NULLS FIRST,
    ServerName ASC NULLS LAST, AppName ASC NULLS LAST, ServiceName ASC NULLS LAST, ServiceID ASC NULLS LAST,
    ChildServiceRef ASC NULLS LAST, ParentServiceRef ASC NULLS LAST, AppID ASC NULLS LAST,
    AppClassName ASC NULLS LAST, AppSubtype ASC NULLS LAST, ServiceCriticality ASC NULLS LAST,
    ParentOfferingID ASC NULLS LAST) AS _rn FROM service_records) WHERE _rn = 1),
g AS (SELECT lower(rtrim(ServerName)) AS k1, lower(rtrim(AppName)) AS k2, lower(rtrim(ServiceName)) AS k3,
    count(*) AS row_count, count(DISTINCT ServiceSysID) AS sys_ids FROM service_records GROUP BY 1, 2,
    3 HAVING count(*) >= 2)
SELECT u.ServerName, u.AppName, u.ServiceName, g.row_count,
    g.sys_ids FROM g JOIN uniq u ON lower(rtrim(u.ServerName)) IS NOT DISTINCT FROM g.k1 AND lower(rtrim(u.AppName)) IS NOT DISTINCT FROM g.k2 AND lower(rtrim(u.ServiceName)) IS NOT DISTINCT FROM g.k3
