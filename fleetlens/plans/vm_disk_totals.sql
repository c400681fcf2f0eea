SELECT min(VMName) AS VMName, count(*) AS disk_rows,
    count(*) FILTER (WHERE DiskCapacity IS NULL) AS null_capacity_rows,
    CAST(sum(DiskCapacity) AS BIGINT) AS total_capacity FROM vm_disk GROUP BY lower(rtrim(VMName))
