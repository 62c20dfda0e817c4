-- Every landed record file with folder date, time, arrival and id quality.
WITH ids AS (
  SELECT 'contacts' AS entity, filename, id FROM crm_contacts
  UNION ALL SELECT 'companies', filename, id FROM crm_companies
  UNION ALL SELECT 'deals', filename, id FROM crm_deals
  UNION ALL SELECT 'users', filename, id FROM crm_users
  UNION ALL SELECT 'communications', filename, id FROM crm_communications
  UNION ALL SELECT 'engagements', filename, CAST(CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS VARCHAR) FROM crm_engagements
),
per AS (SELECT entity, filename, count(*) AS n, count(*) FILTER (WHERE id IS NULL) AS nn, count(DISTINCT id) AS nd FROM ids GROUP BY 1, 2)
SELECT f.filename, f.entity, coalesce(regexp_extract(f.filename, '(?:^|/)(\d{8})(?:/|$)', 1), '') AS partition_date, coalesce(regexp_extract(f.filename, '(?:^|/)(\d{6})\.json$', 1), '') AS partition_time,
       timezone('UTC', f.landed_at) AS landed_at, coalesce(n, 0) AS n_records, coalesce(nn, 0) AS n_null_id, coalesce(nd, 0) AS n_distinct_ids
FROM crm_files f LEFT JOIN per ON per.entity = f.entity AND per.filename = f.filename
WHERE f.filename LIKE '%.json'
