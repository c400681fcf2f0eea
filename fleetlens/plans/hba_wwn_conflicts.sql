WITH p AS (SELECT DISTINCT lower(WorldwideName) AS wwn,
    HostName FROM host_hba WHERE WorldwideName IS NOT NULL AND WorldwideName <> '')
SELECT wwn, count(*) AS host_count,
    list_sort(list(HostName)) AS hosts FROM p GROUP BY wwn HAVING count(*) >= 2
