-- Per entity and folder date: files, records, distinct ids and arrival window.
WITH ids AS (
  SELECT 'contacts' AS entity, filename, id FROM crm_contacts
  UNION ALL SELECT 'companies', filename, id FROM crm_companies
  UNION ALL SELECT 'deals', filename, id FROM crm_deals
  UNION ALL SELECT 'users', filename, id FROM crm_users
  UNION ALL SELECT 'communications', filename, id FROM crm_communications
  UNION ALL SELECT 'engagements', filename, CAST(CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS VARCHAR) FROM crm_engagements
),
r AS (SELECT entity, coalesce(regexp_extract(filename, '(?:^|/)(\d{8})(?:/|$)', 1), '') AS partition_date, filename, id FROM ids WHERE filename LIKE '%.json')
SELECT r.entity, r.partition_date, count(DISTINCT r.filename) AS n_files, count(*) AS n_records,
       count(DISTINCT r.id) AS n_distinct_ids,
       timezone('UTC', min(f.landed_at)) AS first_landed_at, timezone('UTC', max(f.landed_at)) AS last_landed_at
FROM r LEFT JOIN crm_files f ON f.filename = r.filename
GROUP BY 1, 2
