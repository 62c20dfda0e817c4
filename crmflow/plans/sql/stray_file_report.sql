-- Listed objects that no load reads, with any records they hold.
WITH ids AS (
  SELECT 'contacts' AS entity, filename, id FROM crm_contacts
  UNION ALL SELECT 'companies', filename, id FROM crm_companies
  UNION ALL SELECT 'deals', filename, id FROM crm_deals
  UNION ALL SELECT 'users', filename, id FROM crm_users
  UNION ALL SELECT 'communications', filename, id FROM crm_communications
  UNION ALL SELECT 'engagements', filename, CAST(CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS VARCHAR) FROM crm_engagements
),
per AS (SELECT entity, filename, count(*) AS n FROM ids GROUP BY 1, 2)
SELECT f.filename, f.entity,
       CASE WHEN f.filename LIKE '%.json.part' THEN 'unfinished' WHEN f.filename LIKE '%.json.tmp' THEN 'temporary' ELSE 'other' END AS kind,
       timezone('UTC', f.landed_at) AS landed_at, coalesce(per.n, 0) AS n_records
FROM crm_files f LEFT JOIN per ON per.entity = f.entity AND per.filename = f.filename
WHERE f.filename NOT LIKE '%.json'
