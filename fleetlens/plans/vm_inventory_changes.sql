WITH states AS (
    SELECT ImportDate, lower(trim(VMName, ' ')) AS vm, PowerState, CPUs, VM_Memory_GB, VM_Provisioned_GB, Cluster, VMHost, OS, ToolsVersion, Server_HardwareStatus
    FROM vm_history
    QUALIFY row_number() OVER (PARTITION BY ImportDate, vm
        ORDER BY PowerState DESC NULLS LAST, CPUs NULLS LAST, VM_Memory_GB NULLS LAST, VM_Provisioned_GB NULLS LAST, Cluster NULLS LAST,
                 VMHost NULLS LAST, OS NULLS LAST, ToolsVersion NULLS LAST, Server_HardwareStatus NULLS LAST) = 1),
steps AS (
    SELECT d AS ImportDate, lag(d) OVER (ORDER BY d) AS earlier
    FROM (SELECT DISTINCT ImportDate AS d FROM vm_history)),
old AS (
    SELECT steps.ImportDate AS later, s.* EXCLUDE (ImportDate)
    FROM steps JOIN states s ON s.ImportDate = steps.earlier),
new AS (
    SELECT s.* FROM steps JOIN states s ON s.ImportDate = steps.ImportDate
    WHERE steps.earlier IS NOT NULL),
pairs AS (
    SELECT coalesce(new.ImportDate, old.later) AS ImportDate, coalesce(new.vm, old.vm) AS VMName,
        CASE WHEN old.vm IS NULL THEN 'added' WHEN new.vm IS NULL THEN 'removed' ELSE 'changed' END AS change,
        list_filter([
            CASE WHEN old.CPUs IS DISTINCT FROM new.CPUs THEN 'CPUs' END,
            CASE WHEN lower(rtrim(old.Cluster, ' ')) IS DISTINCT FROM lower(rtrim(new.Cluster, ' ')) THEN 'Cluster' END,
            CASE WHEN lower(rtrim(old.OS, ' ')) IS DISTINCT FROM lower(rtrim(new.OS, ' ')) THEN 'OS' END,
            CASE WHEN lower(rtrim(old.PowerState, ' ')) IS DISTINCT FROM lower(rtrim(new.PowerState, ' ')) THEN 'PowerState' END,
            CASE WHEN lower(rtrim(old.Server_HardwareStatus, ' ')) IS DISTINCT FROM lower(rtrim(new.Server_HardwareStatus, ' ')) THEN 'Server_HardwareStatus' END,
            CASE WHEN lower(rtrim(old.ToolsVersion, ' ')) IS DISTINCT FROM lower(rtrim(new.ToolsVersion, ' ')) THEN 'ToolsVersion' END,
            CASE WHEN lower(rtrim(old.VMHost, ' ')) IS DISTINCT FROM lower(rtrim(new.VMHost, ' ')) THEN 'VMHost' END,
            CASE WHEN old.VM_Memory_GB IS DISTINCT FROM new.VM_Memory_GB THEN 'VM_Memory_GB' END,
            CASE WHEN old.VM_Provisioned_GB IS DISTINCT FROM new.VM_Provisioned_GB THEN 'VM_Provisioned_GB' END], lambda x: x IS NOT NULL) AS differing
    FROM old FULL JOIN new ON old.later = new.ImportDate AND old.vm = new.vm)
SELECT ImportDate, VMName, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
FROM pairs
WHERE change <> 'changed' OR len(differing) > 0
