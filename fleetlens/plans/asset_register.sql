WITH owners AS (
WITH host AS (SELECT lower(rtrim(sys_id)) AS k FROM company_master WHERE company_code = 'HOST0')
SELECT i.sys_id, i.ci_class, c.name AS company_name,
    c.cluster AS company_cluster FROM ci_inventory i LEFT JOIN company_master c ON lower(rtrim(c.sys_id)) = lower(rtrim(i.company)) WHERE i.ci_class = 'hardware' UNION ALL SELECT s.sys_id,
    s.ci_class, c.name, c.cluster FROM (SELECT *,
    CASE WHEN lower(rtrim(environment)) = 'shared' AND lower(rtrim(company)) IN (SELECT k FROM host) THEN user_company ELSE display_company END AS owner FROM ci_inventory WHERE ci_class = 'server') s LEFT JOIN company_master c ON lower(rtrim(c.name)) = lower(rtrim(s.owner)) UNION ALL SELECT sys_id,
    ci_class, NULL, NULL FROM ci_inventory WHERE ci_class IS NULL OR ci_class NOT IN ('hardware', 'server')),
clean AS (
    SELECT DISTINCT reading_id, resource_name, energy_kwh FROM sustainability_readings WHERE resource_name IS NOT NULL AND energy_kwh >= 0),
facts AS (
    SELECT VMName AS name, 1 AS kind, lower(trim(Cluster, ' ')) AS cluster, NULL AS server_client, NULL AS hardware_client, NULL AS project, NULL AS service, NULL AS energy FROM vm_info
    UNION ALL SELECT HostName, 2, lower(trim(HostCluster, ' ')), NULL, NULL, NULL, NULL, NULL FROM host_info
    UNION ALL SELECT i.name, 3, NULL, CASE WHEN i.ci_class = 'server' THEN o.company_name END, CASE WHEN i.ci_class = 'hardware' THEN o.company_name END, NULL, NULL, NULL
        FROM ci_inventory i JOIN owners o ON o.sys_id = i.sys_id
    UNION ALL SELECT name, 3, NULL, NULL, NULL,
        CASE WHEN length(rtrim(ProjectRef, ' ')) - length(replace(rtrim(ProjectRef, ' '), '-', '')) >= 4 THEN array_to_string(string_split(rtrim(ProjectRef, ' '), '-')[4:], '-')
             WHEN length(rtrim(ProjectRef, ' ')) - length(replace(rtrim(ProjectRef, ' '), '-', '')) = 2 THEN rtrim(ProjectRef, ' ') END, NULL, NULL
        FROM ci_inventory WHERE ci_class = 'server'
    UNION ALL SELECT ServerName, 4, NULL, NULL, NULL, NULL, ServiceID, NULL FROM service_records
    UNION ALL SELECT resource_name, 4, NULL, NULL, NULL, NULL, NULL, energy_kwh FROM clean),
grouped AS (
    SELECT lower(trim(split_part(name, '.', 1), ' ')) AS name, min(kind) AS kind, list_sort(list(DISTINCT cluster) FILTER (WHERE cluster IS NOT NULL)) AS clusters,
        list_sort(list(DISTINCT server_client) FILTER (WHERE server_client IS NOT NULL)) AS server_clients,
        list_sort(list(DISTINCT hardware_client) FILTER (WHERE hardware_client IS NOT NULL)) AS hardware_clients,
        list_sort(list(DISTINCT project) FILTER (WHERE project IS NOT NULL)) AS projects, count(DISTINCT service) AS services, coalesce(sum(energy), 0) AS energy_kwh
    FROM facts WHERE name IS NOT NULL GROUP BY 1)
SELECT name, ['vm', 'host', 'cmdb', 'other'][kind] AS kind, coalesce(clusters, []) AS clusters, coalesce(server_clients, hardware_clients, []) AS clients,
    coalesce(projects, []) AS projects, services, energy_kwh
FROM grouped
