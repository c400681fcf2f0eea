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
srv AS (SELECT * EXCLUDE (_rn) FROM (SELECT *,
    row_number() OVER (PARTITION BY lower(rtrim(name)) ORDER BY sys_id ASC NULLS LAST,
    ci_class ASC NULLS LAST, company ASC NULLS LAST, environment ASC NULLS LAST,
    display_company ASC NULLS LAST, user_company ASC NULLS LAST, InstallStatus ASC NULLS LAST,
    ProjectRef ASC NULLS LAST, HighAvailability ASC NULLS LAST, VM_CPUs ASC NULLS LAST,
    VM_Memory_GB ASC NULLS LAST, CheckedOutDate ASC NULLS LAST, HardwareStatus ASC NULLS LAST,
    CreatedDate ASC NULLS LAST,
    SupportGroup ASC NULLS LAST) AS _rn FROM (SELECT * FROM ci_inventory WHERE ci_class = 'server')) WHERE _rn = 1)
SELECT CASE WHEN v.OS ILIKE '%windows%' THEN 'Windows' WHEN v.OS ILIKE '%red hat%' THEN 'Red Hat' WHEN v.OS IS NOT NULL THEN 'Other' END AS os_family,
    s.HardwareStatus AS lifecycle_stage,
    CASE WHEN v.CPUs BETWEEN 1 AND 2 THEN 'small' WHEN v.CPUs BETWEEN 3 AND 8 THEN 'medium' WHEN v.CPUs > 8 THEN 'large' END AS size_band,
    count(*) AS vm_count FROM vms v LEFT JOIN srv s ON lower(rtrim(s.name)) = lower(rtrim(v.VMName)) GROUP BY 1,
    2, 3
