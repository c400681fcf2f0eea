WITH host AS (SELECT lower(rtrim(sys_id)) AS k FROM company_master WHERE company_code = 'HOST0')
SELECT i.sys_id, i.ci_class, c.name AS company_name,
    c.cluster AS company_cluster FROM ci_inventory i LEFT JOIN company_master c ON lower(rtrim(c.sys_id)) = lower(rtrim(i.company)) WHERE i.ci_class = 'hardware' UNION ALL SELECT s.sys_id,
    s.ci_class, c.name, c.cluster FROM (SELECT *,
    CASE WHEN lower(rtrim(environment)) = 'shared' AND lower(rtrim(company)) IN (SELECT k FROM host) THEN user_company ELSE display_company END AS owner FROM ci_inventory WHERE ci_class = 'server') s LEFT JOIN company_master c ON lower(rtrim(c.name)) = lower(rtrim(s.owner)) UNION ALL SELECT sys_id,
    ci_class, NULL, NULL FROM ci_inventory WHERE ci_class IS NULL OR ci_class NOT IN ('hardware', 'server')
