WITH ds AS (SELECT * EXCLUDE (_rn) FROM (SELECT *,
    row_number() OVER (PARTITION BY lower(rtrim(Name)) ORDER BY Address ASC NULLS LAST,
    Capacity ASC NULLS LAST, FreeSpace ASC NULLS LAST, FreePct ASC NULLS LAST,
    Type ASC NULLS LAST) AS _rn FROM datastore_info) WHERE _rn = 1)
SELECT CAST(row_number() OVER (ORDER BY FreePct, Name) AS INTEGER) AS rank, Name, FreePct, Capacity,
    FreeSpace FROM ds WHERE FreePct IS NOT NULL ORDER BY FreePct, Name LIMIT 10
