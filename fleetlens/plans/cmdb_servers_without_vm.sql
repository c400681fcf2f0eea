SELECT sys_id, name,
    InstallStatus FROM ci_inventory WHERE ci_class = 'server' AND name IS NOT NULL AND lower(rtrim(name)) NOT IN (SELECT lower(rtrim(VMName)) FROM vm_info WHERE VMName IS NOT NULL) AND lower(rtrim(name)) NOT IN (SELECT lower(rtrim(split_part(HostName,
    '.', 1))) FROM host_info WHERE HostName IS NOT NULL)
