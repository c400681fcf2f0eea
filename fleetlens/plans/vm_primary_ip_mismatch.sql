WITH vms AS (SELECT * EXCLUDE (_rn) FROM (SELECT *,
    row_number() OVER (PARTITION BY lower(rtrim(VMName)) ORDER BY PowerState DESC NULLS LAST,
    VMName ASC NULLS LAST, TemplateFlag ASC NULLS LAST, ConfigStatus ASC NULLS LAST,
    ChangeVersion ASC NULLS LAST, CreateDate ASC NULLS LAST, CPUs ASC NULLS LAST, Memory ASC NULLS LAST,
    BootTime ASC NULLS LAST, NICs ASC NULLS LAST, MinRequiredEVC ASC NULLS LAST,
    PrimaryIPAddress ASC NULLS LAST, ResourcePool ASC NULLS LAST, Folder ASC NULLS LAST,
    Version ASC NULLS LAST, Path ASC NULLS LAST, DataCenter ASC NULLS LAST, Cluster ASC NULLS LAST,
    NumVirtualDisks ASC NULLS LAST, InUseFlag ASC NULLS LAST, VMMonitoring ASC NULLS LAST,
    Network1 ASC NULLS LAST, ObjectID ASC NULLS LAST, ConnectionState ASC NULLS LAST,
    GuestState ASC NULLS LAST, HostName ASC NULLS LAST, OS ASC NULLS LAST, OSTools ASC NULLS LAST,
    VISDKServer ASC NULLS LAST, Tag_Environment ASC NULLS LAST, Tag_Location ASC NULLS LAST,
    Tag_Monitoring ASC NULLS LAST, Tag_Customer ASC NULLS LAST, VM_Unshared ASC NULLS LAST,
    VM_Memory ASC NULLS LAST, VM_Provisioned ASC NULLS LAST) AS _rn FROM vm_info) WHERE _rn = 1),
a AS (SELECT lower(rtrim(VMName)) AS vk, VMName, trim(split_part(IPv4Address, ',', 1)) AS ip FROM vm_network),
ok AS (SELECT * FROM a WHERE ip IS NOT NULL AND ip <> ''),
pairs AS (SELECT DISTINCT vk, ip FROM ok),
cnt AS (SELECT vk, count(*) AS n FROM pairs GROUP BY vk)
SELECT v.VMName, v.PrimaryIPAddress, coalesce(c.n,
    0) AS adapter_ips FROM vms v LEFT JOIN cnt c ON c.vk = lower(rtrim(v.VMName)) WHERE v.PrimaryIPAddress IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.vk = lower(rtrim(v.VMName)) AND p.ip = trim(v.PrimaryIPAddress))
