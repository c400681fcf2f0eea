SELECT min(VMName) AS VMName, count(*) AS disk_rows,
    sum(DiskCapacity) / CAST(1024 AS DOUBLE) AS capacity_gb FROM vm_disk WHERE lower(rtrim(VMName)) NOT IN (SELECT lower(rtrim(VMName)) FROM vm_info WHERE VMName IS NOT NULL) GROUP BY lower(rtrim(VMName))
