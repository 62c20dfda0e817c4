-- NULL ids per object entity among records in .json files.
SELECT table_name, 'id' AS column_name, failures, failures = 0 AS passed FROM (
  SELECT 'communications' AS table_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM crm_communications WHERE filename LIKE '%.json'
  UNION ALL SELECT 'companies', count(*) FILTER (WHERE id IS NULL) FROM crm_companies WHERE filename LIKE '%.json'
  UNION ALL SELECT 'contacts', count(*) FILTER (WHERE id IS NULL) FROM crm_contacts WHERE filename LIKE '%.json'
  UNION ALL SELECT 'deals', count(*) FILTER (WHERE id IS NULL) FROM crm_deals WHERE filename LIKE '%.json'
  UNION ALL SELECT 'users', count(*) FILTER (WHERE id IS NULL) FROM crm_users WHERE filename LIKE '%.json'
)
