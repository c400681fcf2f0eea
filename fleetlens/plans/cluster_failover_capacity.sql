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
spine AS (SELECT lower(rtrim(Name)) AS ck, min(Name) AS ClusterName FROM cluster_info GROUP BY 1),
ph AS (SELECT lower(rtrim(HostCluster)) AS ck, lower(rtrim(HostName)) AS hk,
    max(MemoryMB) AS mb FROM host_info WHERE HostCluster IS NOT NULL GROUP BY 1, 2),
h AS (SELECT ck, count(*) AS hosts, sum(mb) / CAST(1024 AS DOUBLE) AS total_memory_gb,
    max(mb) / CAST(1024 AS DOUBLE) AS largest_host_gb FROM ph GROUP BY ck),
v AS (SELECT lower(rtrim(Cluster)) AS ck,
    sum(VM_Memory) / CAST(1024 AS DOUBLE) AS vm_gb FROM vms WHERE PowerState = 'poweredOn' AND Cluster IS NOT NULL GROUP BY 1)
SELECT s.ClusterName, coalesce(h.hosts, 0) AS hosts, h.total_memory_gb, h.largest_host_gb, coalesce(v.vm_gb,
    0.0) AS vm_memory_gb, h.total_memory_gb - h.largest_host_gb - coalesce(v.vm_gb, 0.0) AS headroom_gb,
    h.total_memory_gb - h.largest_host_gb - coalesce(v.vm_gb,
    0.0) >= 0 AS survives_host_failure FROM spine s LEFT JOIN h ON h.ck = s.ck LEFT JOIN v ON v.ck = s.ck
