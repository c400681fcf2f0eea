WITH n AS (SELECT *, row_number() OVER (PARTITION BY HostName ORDER BY Device ASC NULLS FIRST,
    WorldwideName ASC NULLS LAST, Status ASC NULLS LAST,
    Type ASC NULLS LAST) AS slot FROM host_hba WHERE Device IS NOT NULL OR WorldwideName IS NOT NULL OR Status IS NOT NULL)
SELECT HostName, 'vHBADevice_' || slot AS Col, Device AS Value FROM n UNION ALL SELECT HostName,
    'vHBAWorldwideName_' || slot, WorldwideName FROM n UNION ALL SELECT HostName, 'vHBAStatus_' || slot,
    Status FROM n
