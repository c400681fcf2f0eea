WITH RECURSIVE running AS (
    SELECT VMName, CASE WHEN instr(HostName, '.') > 0 THEN upper(split_part(HostName, '.', 1)) END AS VMHost
    FROM (
        SELECT VMName, HostName, PowerState
        FROM vm_info
        QUALIFY row_number() OVER (PARTITION BY lower(rtrim(VMName, ' '))
            ORDER BY PowerState DESC NULLS LAST, VMName, TemplateFlag NULLS LAST, ConfigStatus NULLS LAST, ChangeVersion NULLS LAST, CreateDate NULLS LAST,
                     CPUs NULLS LAST, Memory NULLS LAST, BootTime NULLS LAST, NICs NULLS LAST, MinRequiredEVC NULLS LAST, PrimaryIPAddress NULLS LAST,
                     ResourcePool NULLS LAST, Folder NULLS LAST, Version NULLS LAST, Path NULLS LAST, DataCenter NULLS LAST, Cluster NULLS LAST,
                     NumVirtualDisks NULLS LAST, InUseFlag NULLS LAST, VMMonitoring NULLS LAST, Network1 NULLS LAST, ObjectID NULLS LAST,
                     ConnectionState NULLS LAST, GuestState NULLS LAST, HostName NULLS LAST) = 1)
    WHERE PowerState = 'poweredOn'),
servers AS (
    SELECT VMHost, lower(rtrim(VMName, ' ')) AS server FROM running WHERE VMHost IS NOT NULL
    UNION SELECT VMHost, lower(VMHost) FROM running WHERE VMHost IS NOT NULL),
stopped AS (
    SELECT DISTINCT v.VMHost, s.ServiceID, coalesce(s.ServiceCriticality = '1 - most critical', false) AS critical
    FROM servers v JOIN service_records s ON lower(rtrim(s.ServerName, ' ')) = v.server),
edges AS (
    SELECT DISTINCT ServiceID AS service, ParentServiceRef AS parent
    FROM service_records WHERE ServiceID IS NOT NULL AND ParentServiceRef IS NOT NULL),
affected(VMHost, ServiceID) AS (
    SELECT VMHost, ServiceID FROM stopped
    UNION SELECT a.VMHost, e.service FROM affected a JOIN edges e ON e.parent = a.ServiceID)
SELECT h.VMHost, h.vms, coalesce(s.services, 0) AS stopped_services, coalesce(s.critical, 0) AS critical_services, coalesce(a.services, 0) AS affected_services
FROM (SELECT VMHost, count(*) AS vms FROM running WHERE VMHost IS NOT NULL GROUP BY VMHost) h
LEFT JOIN (
    SELECT VMHost, count(DISTINCT ServiceID) AS services, count(DISTINCT ServiceID) FILTER (WHERE critical) AS critical FROM stopped GROUP BY VMHost) s
    ON s.VMHost = h.VMHost
LEFT JOIN (SELECT VMHost, count(*) AS services FROM affected GROUP BY VMHost) a ON a.VMHost = h.VMHost
