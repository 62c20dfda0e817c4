-- Per entity and property key: inferred type, records with a value, first and last folder date.
WITH objs AS (
  SELECT 'contacts' AS entity, * FROM crm_contacts WHERE filename LIKE '%.json'
  UNION ALL SELECT 'companies', * FROM crm_companies WHERE filename LIKE '%.json'
  UNION ALL SELECT 'deals', * FROM crm_deals WHERE filename LIKE '%.json'
  UNION ALL SELECT 'users', * FROM crm_users WHERE filename LIKE '%.json'
  UNION ALL SELECT 'communications', * FROM crm_communications WHERE filename LIKE '%.json'
),
kv AS (SELECT o.entity, k.key AS property, k.type AS t, coalesce(regexp_extract(o.filename, '(?:^|/)(\d{8})(?:/|$)', 1), '') AS pd
       FROM objs o, json_each(o.properties) k
       WHERE json_valid(o.properties) AND json_type(o.properties) = 'OBJECT')
SELECT entity, property,
       CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'string'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'HUGEINT')) FILTER (WHERE t <> 'NULL') THEN 'bigint'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) FILTER (WHERE t <> 'NULL') THEN 'double'
            WHEN bool_and(t = 'BOOLEAN') FILTER (WHERE t <> 'NULL') THEN 'boolean'
            WHEN bool_and(t = 'OBJECT') FILTER (WHERE t <> 'NULL') THEN 'struct'
            WHEN bool_and(t = 'ARRAY') FILTER (WHERE t <> 'NULL') THEN 'array'
            ELSE 'string' END AS data_type,
       count(*) FILTER (WHERE t <> 'NULL') AS n_records,
       min(pd) FILTER (WHERE t <> 'NULL' AND pd <> '') AS first_date,
       max(pd) FILTER (WHERE t <> 'NULL' AND pd <> '') AS last_date
FROM kv GROUP BY 1, 2
