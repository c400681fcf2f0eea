SELECT SupportGroup, HardwareStatus, InstallStatus,
    count(*) AS items FROM ci_inventory WHERE ci_class = 'server' GROUP BY 1, 2, 3
