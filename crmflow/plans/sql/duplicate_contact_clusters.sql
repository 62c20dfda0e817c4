-- Contacts connected through a shared email or phone key, with the smallest id of each cluster.
WITH RECURSIVE lc AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_contacts WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
c AS (SELECT id, lower(trim(json_extract_string(properties, '$.email'))) AS e,
             regexp_replace(coalesce(json_extract_string(properties, '$.phone'), ''), '[^0-9]', '', 'g') AS p
      FROM lc WHERE NOT coalesce(archived, false)),
keys AS (SELECT id, 'e:' || e AS k FROM c WHERE e LIKE '%@%'
         UNION SELECT id, 'p:' || p FROM c WHERE length(p) >= 7),
edges AS (SELECT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst)
SELECT src AS contact_id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
