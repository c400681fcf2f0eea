WITH totals AS (SELECT LIOS, Mono_Bisite,
    CAST(sum((CASE WHEN trim(VM_CPUs) = '' THEN 0 ELSE CASE WHEN regexp_full_match(trim(VM_CPUs),
    '[+-]?[0-9]+') THEN TRY_CAST(trim(VM_CPUs) AS INTEGER) END END)) AS BIGINT) AS Total_CPU,
    sum((CASE WHEN trim(VM_Memory_GB) = '' THEN 0.0 WHEN regexp_full_match(trim(VM_Memory_GB),
    '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(VM_Memory_GB) AS DOUBLE) END)) AS Total_Memory_GB FROM (SELECT *,
    (CASE WHEN ProjectRef IS NULL THEN '-' WHEN (length(rtrim(ProjectRef)) - length(replace(rtrim(ProjectRef),
    '-', ''))) >= 4 THEN array_to_string(list_slice(string_split(rtrim(ProjectRef), '-'), 4,
    length(rtrim(ProjectRef))), '-') WHEN (length(rtrim(ProjectRef)) - length(replace(rtrim(ProjectRef), '-',
    ''))) = 2 THEN rtrim(ProjectRef) END) AS LIOS,
    (CASE WHEN HighAvailability = '0' THEN 'Monosite' WHEN HighAvailability = '1' THEN 'Bisite' END) AS Mono_Bisite FROM ci_inventory WHERE ci_class = 'server' AND InstallStatus IS NOT NULL AND lower(rtrim(InstallStatus)) <> 'retired') GROUP BY 1,
    2)
SELECT *,
    (CAST(1.0 AS DOUBLE) * Total_CPU + CAST(0.25 AS DOUBLE) * Total_Memory_GB) * CASE WHEN Mono_Bisite = 'Monosite' THEN CAST(1.0 AS DOUBLE) WHEN Mono_Bisite = 'Bisite' THEN CAST(2.0 AS DOUBLE) END AS CapacityScore FROM totals
