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
hc AS (SELECT lower(rtrim(HostCluster)) AS ck, lower(rtrim(HostName)) AS hk,
    max((CASE WHEN regexp_full_match(trim(NumCPU),
    '[+-]?[0-9]+') THEN TRY_CAST(trim(NumCPU) AS INTEGER) END)) AS cores FROM host_info WHERE HostCluster IS NOT NULL GROUP BY 1,
    2),
pc AS (SELECT ck, sum(cores) AS physical_cores FROM hc GROUP BY ck),
vc AS (SELECT lower(rtrim(Cluster)) AS ck, sum(CPUs) AS vcpus FROM vms WHERE Cluster IS NOT NULL GROUP BY 1)
SELECT s.ClusterName, CAST(coalesce(pc.physical_cores, 0) AS BIGINT) AS physical_cores,
    CAST(coalesce(vc.vcpus, 0) AS BIGINT) AS vcpus, CASE WHEN coalesce(pc.physical_cores,
    0) <> 0 THEN coalesce(vc.vcpus,
    0) / pc.physical_cores END AS ratio FROM spine s LEFT JOIN pc ON pc.ck = s.ck LEFT JOIN vc ON vc.ck = s.ck
