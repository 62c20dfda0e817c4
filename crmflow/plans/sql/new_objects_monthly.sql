-- Created contacts, companies and deals per month of createdAt.
WITH a AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_contacts WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
), b AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_companies WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
u AS (SELECT 'contacts' AS entity, createdAt, archived FROM a UNION ALL SELECT 'companies', createdAt, archived FROM b
      UNION ALL SELECT 'deals', createdAt, archived FROM c)
SELECT entity, strftime(createdAt, '%Y-%m') AS month, count(*) AS n_created, count(*) FILTER (WHERE coalesce(archived, false)) AS n_archived_now
FROM u WHERE createdAt IS NOT NULL GROUP BY 1, 2
