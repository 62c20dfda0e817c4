-- Share of records carrying a usable value per entity and property key.
WITH objs AS (
  SELECT 'contacts' AS entity, * FROM crm_contacts WHERE filename LIKE '%.json'
  UNION ALL SELECT 'companies', * FROM crm_companies WHERE filename LIKE '%.json'
  UNION ALL SELECT 'deals', * FROM crm_deals WHERE filename LIKE '%.json'
  UNION ALL SELECT 'users', * FROM crm_users WHERE filename LIKE '%.json'
  UNION ALL SELECT 'communications', * FROM crm_communications WHERE filename LIKE '%.json'
),
tot AS (SELECT entity, count(*) AS n_records FROM objs GROUP BY 1),
kv AS (SELECT o.entity, k.key AS property, json_type(o.properties, '$."' || k.key || '"') AS t,
              json_extract_string(o.properties, '$."' || k.key || '"') AS s
       FROM objs o, json_each(o.properties) k
       WHERE json_valid(o.properties) AND json_type(o.properties) = 'OBJECT')
SELECT kv.entity, property, count(*) FILTER (WHERE t <> 'NULL' AND NOT (t = 'VARCHAR' AND trim(s) = '')) AS n_filled,
       tot.n_records, count(*) FILTER (WHERE t <> 'NULL' AND NOT (t = 'VARCHAR' AND trim(s) = '')) / tot.n_records AS fill_rate
FROM kv JOIN tot USING (entity) GROUP BY kv.entity, property, tot.n_records
