WITH host AS (SELECT lower(rtrim(sys_id)) AS k FROM company_master WHERE company_code = 'HOST0'),
hw AS (SELECT lower(rtrim(i.name)) AS rk, c.name AS hw_client,
    c.cluster AS hw_cluster FROM ci_inventory i LEFT JOIN company_master c ON lower(rtrim(c.sys_id)) = lower(rtrim(i.company)) WHERE i.ci_class = 'hardware' AND i.name IS NOT NULL),
sv0 AS (SELECT lower(rtrim(i.name)) AS rk,
    CASE WHEN lower(rtrim(i.environment)) = 'shared' AND lower(rtrim(i.company)) IN (SELECT k FROM host) THEN i.user_company ELSE i.display_company END AS owner FROM ci_inventory i WHERE i.ci_class = 'server' AND i.name IS NOT NULL),
sv AS (SELECT sv0.rk, c.name AS sv_client,
    c.cluster AS sv_cluster FROM sv0 LEFT JOIN company_master c ON lower(rtrim(c.name)) = lower(rtrim(sv0.owner))),
clean AS (SELECT DISTINCT * FROM sustainability_readings WHERE resource_name IS NOT NULL AND energy_kwh IS NOT NULL AND energy_kwh >= 0)
SELECT Client, CAST(reading_time AS DATE) AS day, count(*) AS readings, sum(energy_kwh) AS energy_kwh,
    sum(carbon_kg) AS carbon_kg FROM (SELECT r.*, coalesce(sv.sv_client, hw.hw_client) AS Client,
    coalesce(sv.sv_cluster,
    hw.hw_cluster) AS Cluster FROM clean r LEFT JOIN hw ON hw.rk = lower(rtrim(r.resource_name)) LEFT JOIN sv ON sv.rk = lower(rtrim(r.resource_name))) GROUP BY 1,
    2
