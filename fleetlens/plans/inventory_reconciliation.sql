WITH e AS (SELECT DISTINCT lower(rtrim(VMName)) AS name FROM vm_info WHERE VMName IS NOT NULL),
c AS (SELECT DISTINCT lower(rtrim(name)) AS name FROM ci_inventory WHERE ci_class = 'server' AND name IS NOT NULL),
r AS (SELECT DISTINCT lower(rtrim(resource_name)) AS name FROM sustainability_readings WHERE resource_name IS NOT NULL),
a AS (SELECT name FROM e UNION SELECT name FROM c UNION SELECT name FROM r)
SELECT a.name, a.name IN (SELECT name FROM e) AS in_export, a.name IN (SELECT name FROM c) AS in_cmdb,
    a.name IN (SELECT name FROM r) AS in_readings FROM a
