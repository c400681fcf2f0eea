WITH texts AS (
    SELECT 'host_info' AS table_name, 'NumCPU' AS column_name, NumCPU AS value FROM host_info
    UNION ALL SELECT 'ci_inventory', 'VM_CPUs', VM_CPUs FROM ci_inventory WHERE ci_class = 'server'
    UNION ALL SELECT 'ci_inventory', 'VM_Memory_GB', VM_Memory_GB FROM ci_inventory WHERE ci_class = 'server')
SELECT table_name, column_name, value, count(*) AS row_count
FROM texts
WHERE trim(value, ' ') <> '' AND CASE
    WHEN column_name = 'VM_Memory_GB' THEN NOT regexp_full_match(trim(value, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    ELSE NOT regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') OR TRY_CAST(trim(value, ' ') AS INTEGER) IS NULL END
GROUP BY table_name, column_name, value
