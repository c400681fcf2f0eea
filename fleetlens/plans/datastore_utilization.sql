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
ds AS (SELECT * EXCLUDE (_rn) FROM (SELECT *,
    row_number() OVER (PARTITION BY lower(rtrim(Name)) ORDER BY Address ASC NULLS LAST,
    Capacity ASC NULLS LAST, FreeSpace ASC NULLS LAST, FreePct ASC NULLS LAST,
    Type ASC NULLS LAST) AS _rn FROM datastore_info) WHERE _rn = 1),
pl AS (SELECT lower(rtrim((CASE WHEN instr(Path, '[') > 0 AND instr(Path, ']') > instr(Path,
    '[') THEN substring(Path, instr(Path, '[') + 1, instr(Path, ']') - instr(Path, '[') - 1) END))) AS dk,
    count(*) AS n, sum(VM_Provisioned) AS prov FROM vms WHERE (CASE WHEN instr(Path, '[') > 0 AND instr(Path,
    ']') > instr(Path, '[') THEN substring(Path, instr(Path, '[') + 1, instr(Path, ']') - instr(Path,
    '[') - 1) END) IS NOT NULL GROUP BY 1)
SELECT ds.Name, ds.Capacity / CAST(1024 AS DOUBLE) AS capacity_gb,
    ds.FreeSpace / CAST(1024 AS DOUBLE) AS free_gb, coalesce(pl.n, 0) AS vm_count, coalesce(pl.prov,
    0) / CAST(1024 AS DOUBLE) AS provisioned_gb, CASE WHEN ds.Capacity <> 0 THEN (coalesce(pl.prov,
    0) / CAST(1024 AS DOUBLE)) / (ds.Capacity / CAST(1024 AS DOUBLE)) END AS provisioned_ratio FROM ds LEFT JOIN pl ON pl.dk = lower(rtrim(ds.Name))
