WITH running AS (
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
clean AS (
    SELECT DISTINCT reading_id, lower(rtrim(resource_name, ' ')) AS resource, energy_kwh, reading_time
    FROM sustainability_readings WHERE resource_name IS NOT NULL AND energy_kwh >= 0),
energy AS (
    SELECT resource, count(*) AS readings, sum(energy_kwh) AS energy_kwh, max(reading_time) AS last_reading FROM clean GROUP BY resource),
named AS (
    SELECT name, count(*) AS vms
    FROM (SELECT unnest(list_distinct([lower(trim(VMName, ' ')), lower(VMHost)])) AS name FROM running)
    GROUP BY name)
SELECT i.sys_id, i.name, i.ci_class, coalesce(n.vms, 0) AS running_vms, coalesce(e.readings, 0) AS readings, e.energy_kwh, e.last_reading
FROM ci_inventory i
LEFT JOIN named n ON n.name = lower(rtrim(i.name, ' '))
LEFT JOIN energy e ON e.resource = lower(rtrim(i.name, ' '))
WHERE lower(rtrim(i.InstallStatus, ' ')) = 'retired' AND i.name IS NOT NULL AND (n.vms > 0 OR e.readings > 0)
