WITH a AS (SELECT lower(rtrim(VMName)) AS vk, VMName, trim(split_part(IPv4Address, ',',
    1)) AS ip FROM vm_network),
ok AS (SELECT * FROM a WHERE ip IS NOT NULL AND ip <> ''),
p AS (SELECT ip, vk, min(VMName) AS nm FROM ok GROUP BY 1, 2)
SELECT ip, count(*) AS vm_count, list_sort(list(nm)) AS vm_names FROM p GROUP BY ip HAVING count(*) >= 2
