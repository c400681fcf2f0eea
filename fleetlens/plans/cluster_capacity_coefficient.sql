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
per AS (SELECT min(Cluster) AS Cluster, CAST(sum(CPUs) AS BIGINT) AS total_cpus,
    CAST(sum(VM_Memory // 1024) AS BIGINT) AS total_memory_gb FROM vms GROUP BY lower(rtrim(Cluster))),
w AS (SELECT *, total_cpus + CAST(0.25 AS DOUBLE) * total_memory_gb AS wt FROM per)
SELECT Cluster, total_cpus, total_memory_gb,
    CASE WHEN (SELECT sum(wt) FROM w) <> 0 THEN wt / (SELECT sum(wt) FROM w) END AS coefficient FROM w
