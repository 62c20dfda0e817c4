-- Ids landed more than once, with repeats, versions and conflicts.
WITH objs AS (
  SELECT 'contacts' AS entity, * FROM crm_contacts WHERE filename LIKE '%.json'
  UNION ALL SELECT 'companies', * FROM crm_companies WHERE filename LIKE '%.json'
  UNION ALL SELECT 'deals', * FROM crm_deals WHERE filename LIKE '%.json'
  UNION ALL SELECT 'users', * FROM crm_users WHERE filename LIKE '%.json'
  UNION ALL SELECT 'communications', * FROM crm_communications WHERE filename LIKE '%.json'
),
r AS (SELECT *, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u FROM objs WHERE id IS NOT NULL),
agg AS (
  SELECT entity, id, count(*) AS n_records, count(DISTINCT filename) AS n_files,
         count(DISTINCT coalesce(CAST(u AS VARCHAR), '<none>')) AS n_versions,
         count(*) - count(DISTINCT (properties, createdAt, updatedAt, archived)) AS n_exact_repeats
  FROM r GROUP BY entity, id HAVING count(*) >= 2
), conf AS (
  SELECT DISTINCT entity, id FROM r WHERE u IS NOT NULL
  GROUP BY entity, id, u HAVING count(DISTINCT (properties, archived)) > 1
)
SELECT agg.*, conf.id IS NOT NULL AS has_conflict FROM agg LEFT JOIN conf USING (entity, id)
