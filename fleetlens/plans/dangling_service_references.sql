WITH ids AS (SELECT DISTINCT ServiceID FROM service_records WHERE ServiceID IS NOT NULL)
SELECT * FROM (SELECT ServiceID, ServerName, AppName, ServiceName, ParentServiceRef, ChildServiceRef,
    list_filter([CASE WHEN ChildServiceRef IS NOT NULL AND ChildServiceRef NOT IN (SELECT ServiceID FROM ids) THEN 'child' END,
    CASE WHEN ParentServiceRef IS NOT NULL AND ParentServiceRef NOT IN (SELECT ServiceID FROM ids) THEN 'parent' END],
    lambda x: x IS NOT NULL) AS missing FROM service_records) WHERE len(missing) > 0
