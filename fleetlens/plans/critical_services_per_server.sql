WITH uniq AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY lower(rtrim(ServerName)),
    lower(rtrim(AppName)), lower(rtrim(ServiceName)) ORDER BY ServiceSysID ASC NULLS FIRST,
    ServerName ASC NULLS LAST, AppName ASC NULLS LAST, ServiceName ASC NULLS LAST, ServiceID ASC NULLS LAST,
    ChildServiceRef ASC NULLS LAST, ParentServiceRef ASC NULLS LAST, AppID ASC NULLS LAST,
    AppClassName ASC NULLS LAST, AppSubtype ASC NULLS LAST, ServiceCriticality ASC NULLS LAST,
    ParentOfferingID ASC NULLS LAST) AS _rn FROM service_records) WHERE _rn = 1)
SELECT min(ServerName) AS ServerName, ServiceCriticality,
    count(*) AS services FROM uniq GROUP BY lower(rtrim(ServerName)), ServiceCriticality
