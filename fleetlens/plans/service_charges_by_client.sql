WITH provider AS (
    SELECT lower(rtrim(sys_id, ' ')) AS k FROM company_master WHERE company_code = 'HOST0'),
servers AS (
    SELECT lower(rtrim(name, ' ')) AS server,
        CASE WHEN lower(rtrim(environment, ' ')) = 'shared' AND lower(rtrim(company, ' ')) IN (SELECT k FROM provider) THEN user_company ELSE display_company END AS owner
    FROM ci_inventory WHERE ci_class = 'server' AND name IS NOT NULL),
by_server AS (
    SELECT s.server, c.name AS client FROM servers s JOIN company_master c ON lower(rtrim(c.name, ' ')) = lower(rtrim(s.owner, ' '))),
unowned AS (
    SELECT DISTINCT s.server FROM servers s LEFT JOIN company_master c ON lower(rtrim(c.name, ' ')) = lower(rtrim(s.owner, ' ')) WHERE c.name IS NULL),
by_hardware AS (
    SELECT lower(rtrim(i.name, ' ')) AS server, c.name AS client
    FROM ci_inventory i JOIN company_master c ON lower(rtrim(c.sys_id, ' ')) = lower(rtrim(i.company, ' '))
    WHERE i.ci_class = 'hardware' AND (lower(rtrim(i.name, ' ')) IN (SELECT server FROM unowned) OR lower(rtrim(i.name, ' ')) NOT IN (SELECT server FROM servers))),
owners AS (
    SELECT DISTINCT server, lower(rtrim(client, ' ')) AS client FROM (SELECT * FROM by_server UNION ALL SELECT * FROM by_hardware) WHERE client IS NOT NULL),
services AS (
    SELECT lower(rtrim(ServerName, ' ')) AS server, lower(rtrim(ParentOfferingID, ' ')) AS offering
    FROM service_records
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(ServerName, ' ')), lower(rtrim(AppName, ' ')), lower(rtrim(ServiceName, ' '))
        ORDER BY ServiceSysID NULLS FIRST, ServerName NULLS LAST, AppName NULLS LAST, ServiceName NULLS LAST, ServiceID NULLS LAST, ChildServiceRef NULLS LAST,
                 ParentServiceRef NULLS LAST, AppID NULLS LAST, AppClassName NULLS LAST, AppSubtype NULLS LAST, ServiceCriticality NULLS LAST, ParentOfferingID NULLS LAST) = 1),
prices AS (
    SELECT lower(rtrim(OfferingID, ' ')) AS offering, MonthlyPrice AS price
    FROM service_offerings
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(OfferingID, ' '))
        ORDER BY OfferingName NULLS LAST, ServiceTier NULLS LAST, OfferingStatus NULLS LAST, MonthlyPrice NULLS LAST) = 1),
shares AS (
    SELECT o.client, p.price, greatest(count(o.client) OVER (PARTITION BY s.id), 1) AS clients
    FROM (SELECT *, row_number() OVER () AS id FROM services) s
    LEFT JOIN prices p ON p.offering = s.offering
    LEFT JOIN owners o ON o.server = s.server)
SELECT c.name AS Client, count(*) AS services, count(*) FILTER (WHERE price IS NULL) AS unpriced_services, coalesce(sum(price / clients), 0) AS monthly_charge
FROM shares s LEFT JOIN (SELECT lower(rtrim(name, ' ')) AS client, min(name) AS name FROM company_master GROUP BY 1) c ON c.client = s.client
GROUP BY c.name
