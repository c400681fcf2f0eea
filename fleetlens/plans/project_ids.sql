SELECT sys_id, ProjectRef, LIOS, Mono_Bisite FROM (SELECT *,
    (CASE WHEN ProjectRef IS NULL THEN '-' WHEN (length(rtrim(ProjectRef)) - length(replace(rtrim(ProjectRef),
    '-', ''))) >= 4 THEN array_to_string(list_slice(string_split(rtrim(ProjectRef), '-'), 4,
    length(rtrim(ProjectRef))), '-') WHEN (length(rtrim(ProjectRef)) - length(replace(rtrim(ProjectRef), '-',
    ''))) = 2 THEN rtrim(ProjectRef) END) AS LIOS,
    (CASE WHEN HighAvailability = '0' THEN 'Monosite' WHEN HighAvailability = '1' THEN 'Bisite' END) AS Mono_Bisite FROM ci_inventory WHERE ci_class = 'server')
