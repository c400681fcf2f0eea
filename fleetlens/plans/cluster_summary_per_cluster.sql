WITH hs AS (SELECT lower(rtrim(HostCluster)) AS ck, lower(rtrim(HostName)) AS hk,
    (CASE WHEN trim(NumCPU) = '' THEN 0 ELSE CASE WHEN regexp_full_match(trim(NumCPU),
    '[+-]?[0-9]+') THEN TRY_CAST(trim(NumCPU) AS INTEGER) END END) AS cpu,
    CASE WHEN NOT (Manufacturer ILIKE 'vmware%') THEN split_part(Manufacturer, ' ', 1) END AS FirstWord,
    CASE WHEN NOT (Model ILIKE 'vmware%') THEN string_split(Model, '-')[-1] END AS LastTwoSegments, CpuNum,
    CpuCore FROM host_info),
tot AS (SELECT ck, sum(cpu) AS nb_cpu,
    count(DISTINCT hk) AS Nb_Hosts FROM hs WHERE ck IS NOT NULL GROUP BY ck),
sig AS (SELECT ck, FirstWord, LastTwoSegments, CpuNum, CpuCore,
    count(DISTINCT hk) AS n FROM hs WHERE ck IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ck ORDER BY n DESC, concat_ws('-',
    coalesce(FirstWord, ''), coalesce(LastTwoSegments, ''), coalesce(CAST(CpuNum AS VARCHAR), ''),
    coalesce(CAST(CpuCore AS VARCHAR), '')) ASC, CpuNum ASC NULLS FIRST, CpuCore ASC NULLS FIRST,
    FirstWord ASC NULLS FIRST, LastTwoSegments ASC NULLS FIRST) AS rn FROM sig) WHERE rn = 1),
hagg AS (SELECT tot.ck, tot.nb_cpu, tot.Nb_Hosts, top.FirstWord, top.LastTwoSegments, top.CpuNum,
    top.CpuCore FROM tot JOIN top ON top.ck = tot.ck),
vagg AS (SELECT lower(rtrim(Cluster)) AS ck, count(DISTINCT lower(rtrim(VMName))) AS Nb_VM,
    count(OS) AS OS_Total,
    count(DISTINCT CASE WHEN OS ILIKE '%windows%' THEN lower(rtrim(VMName)) END) AS OS_Windows,
    count(DISTINCT CASE WHEN OS ILIKE '%red hat%' THEN lower(rtrim(VMName)) END) AS OS_Linux,
    count(DISTINCT CASE WHEN OS IS NOT NULL AND NOT (OS ILIKE '%windows%') AND NOT (OS ILIKE '%red hat%') THEN lower(rtrim(VMName)) END) AS OS_Others FROM vm_info WHERE Cluster IS NOT NULL GROUP BY 1)
SELECT c.Name AS ClusterName, CAST(coalesce(hagg.nb_cpu, 0) AS BIGINT) AS nb_cpu, CAST(coalesce(hagg.Nb_Hosts,
    0) AS BIGINT) AS Nb_Hosts, CAST(coalesce(v.Nb_VM, 0) AS BIGINT) AS Nb_VM, CAST(coalesce(v.OS_Total,
    0) AS BIGINT) AS OS_Total, CAST(coalesce(v.OS_Windows, 0) AS BIGINT) AS OS_Windows,
    CAST(coalesce(v.OS_Linux, 0) AS BIGINT) AS OS_Linux, CAST(coalesce(v.OS_Others,
    0) AS BIGINT) AS OS_Others, hagg.FirstWord, hagg.LastTwoSegments, hagg.CpuNum, hagg.CpuCore,
    CASE WHEN hagg.ck IS NOT NULL THEN concat_ws('-', coalesce(hagg.FirstWord, ''),
    coalesce(hagg.LastTwoSegments, ''), coalesce(CAST(hagg.CpuNum AS VARCHAR), ''),
    coalesce(CAST(hagg.CpuCore AS VARCHAR),
    '')) END AS Result FROM cluster_info c LEFT JOIN hagg ON hagg.ck = lower(rtrim(c.Name)) LEFT JOIN vagg v ON v.ck = lower(rtrim(c.Name))
