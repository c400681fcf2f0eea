WITH hs AS (SELECT lower(rtrim(HostCluster)) AS ck, lower(rtrim(HostName)) AS hk,
    (CASE WHEN trim(NumCPU) = '' THEN 0 ELSE CASE WHEN regexp_full_match(trim(NumCPU),
    '[+-]?[0-9]+') THEN TRY_CAST(trim(NumCPU) AS INTEGER) END END) AS cpu,
    CASE WHEN NOT (Manufacturer ILIKE 'vmware%') THEN split_part(Manufacturer, ' ', 1) END AS FirstWord,
    CASE WHEN NOT (Model ILIKE 'vmware%') THEN string_split(Model, '-')[-1] END AS LastTwoSegments, CpuNum,
    CpuCore FROM host_info)
SELECT FirstWord, LastTwoSegments, CpuNum, CpuCore, concat_ws('-', coalesce(FirstWord, ''),
    coalesce(LastTwoSegments, ''), coalesce(CAST(CpuNum AS VARCHAR), ''), coalesce(CAST(CpuCore AS VARCHAR),
    '')) AS Result, count(DISTINCT hk) AS hosts, count(DISTINCT ck) AS clusters FROM hs GROUP BY FirstWord,
    LastTwoSegments, CpuNum, CpuCore
