WITH states AS (
    SELECT ImportDate, lower(trim(VMName, ' ')) AS vm, VM_Memory_GB, lower(rtrim(Cluster, ' ')) AS ck
    FROM vm_history
    QUALIFY row_number() OVER (PARTITION BY ImportDate, vm
        ORDER BY PowerState DESC NULLS LAST, CPUs NULLS LAST, VM_Memory_GB NULLS LAST, VM_Provisioned_GB NULLS LAST, Cluster NULLS LAST,
                 VMHost NULLS LAST, OS NULLS LAST, ToolsVersion NULLS LAST, Server_HardwareStatus NULLS LAST) = 1),
dates AS (
    SELECT ImportDate, epoch(ImportDate) / 86400.0 AS day FROM (SELECT DISTINCT ImportDate FROM vm_history)),
grid AS (
    SELECT c.ck, d.ImportDate, d.day, coalesce(m.memory, 0) AS memory
    FROM (SELECT DISTINCT ck FROM states WHERE ck IS NOT NULL) c CROSS JOIN dates d
    LEFT JOIN (SELECT ck, ImportDate, sum(VM_Memory_GB) AS memory FROM states GROUP BY ck, ImportDate) m
        ON m.ck = c.ck AND m.ImportDate = d.ImportDate),
trend AS (
    SELECT ck, CASE WHEN count(*) > 1 THEN regr_slope(memory, day - 20000) END AS slope,
        CASE WHEN count(*) > 1 THEN regr_intercept(memory, day - 20000) END AS start,
        max(day) - 20000 AS last_day, arg_max(memory, day) AS latest
    FROM grid GROUP BY ck),
hosts AS (
    SELECT ck, sum(mb) / 1024.0 AS gb
    FROM (SELECT lower(rtrim(HostCluster, ' ')) AS ck, lower(rtrim(HostName, ' ')) AS hk, max(MemoryMB) AS mb FROM host_info GROUP BY 1, 2)
    GROUP BY ck)
SELECT t.ck AS Cluster, slope AS growth_gb_per_day, CAST(latest AS BIGINT) AS latest_memory_gb, CAST(coalesce(gb, 0) AS DOUBLE) AS physical_gb,
    CASE WHEN coalesce(gb, 0) <> 0 AND slope > 0.000001 THEN greatest((gb - start - slope * last_day) / slope, 0) END AS days_left
FROM trend t LEFT JOIN hosts h ON h.ck = t.ck
