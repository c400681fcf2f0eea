WITH g AS (SELECT lower(rtrim(VMName)) AS k, min(VMName) AS VMName, count(*) AS row_count,
    count(DISTINCT PowerState) AS power_states FROM vm_info GROUP BY 1 HAVING count(*) >= 2),
dr AS (SELECT lower(rtrim(VMName)) AS k,
    count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM vm_info) GROUP BY 1)
SELECT g.VMName, g.row_count, dr.distinct_rows, g.power_states FROM g JOIN dr ON dr.k = g.k
