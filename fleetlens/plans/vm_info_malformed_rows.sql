SELECT * FROM (SELECT ObjectID, VMName, HostName, VISDKServer, Path, PowerState,
    list_sort(list_filter([CASE WHEN HostName IS NOT NULL AND instr(HostName, '.') = 0 THEN 'host_no_dot' END,
    CASE WHEN VISDKServer IS NOT NULL AND instr(VISDKServer, '.') = 0 THEN 'vcenter_no_dot' END,
    CASE WHEN Path IS NULL THEN 'path_null' END, CASE WHEN Path IS NOT NULL AND NOT (instr(Path,
    '[') > 0 AND instr(Path, ']') > instr(Path, '[')) THEN 'path_no_datastore' END,
    CASE WHEN PowerState IS NULL THEN 'power_state_null' END,
    CASE WHEN VMName <> trim(VMName) THEN 'name_padded' END],
    lambda x: x IS NOT NULL)) AS reasons FROM vm_info) WHERE len(reasons) > 0
