WITH RECURSIVE edges AS (SELECT DISTINCT ServiceID AS child,
    ParentServiceRef AS parent FROM service_records WHERE ServiceID IS NOT NULL AND ParentServiceRef IS NOT NULL),
walk(ServiceID, AncestorID, depth, path) AS (SELECT child, parent, 1, [child,
    parent] FROM edges UNION ALL SELECT w.ServiceID, e.parent, w.depth + 1, list_append(w.path,
    e.parent) FROM walk w JOIN edges e ON e.child = w.AncestorID WHERE w.AncestorID <> w.ServiceID AND NOT list_contains(list_slice(w.path,
    2, len(w.path)), e.parent)),
closure AS (SELECT ServiceID, AncestorID, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2)
SELECT AncestorID AS ServiceID, count(DISTINCT ServiceID) AS dependents,
    count(DISTINCT ServiceID) FILTER (WHERE depth = 1) AS direct FROM closure GROUP BY AncestorID
