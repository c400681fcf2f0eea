SELECT 'cluster_info' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM cluster_info
UNION ALL
SELECT 'company_master' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM company_master
UNION ALL
SELECT 'host_info' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM host_info
UNION ALL
SELECT 'host_hba' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns FROM host_hba
UNION ALL
SELECT 'datastore_info' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM datastore_info
UNION ALL
SELECT 'vm_info' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns FROM vm_info
UNION ALL
SELECT 'vm_disk' AS table_name, count(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns FROM vm_disk
UNION ALL
SELECT 'vm_config' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM vm_config
UNION ALL
SELECT 'vm_network' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM vm_network
UNION ALL
SELECT 'ci_inventory' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM ci_inventory
UNION ALL
SELECT 'service_records' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM service_records
UNION ALL
SELECT 'sustainability_readings' AS table_name, count(*) AS row_count,
    CAST([] AS VARCHAR[]) AS missing_columns FROM sustainability_readings
