-- Current version of each object: latest updatedAt instant, then filename, then properties text.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u
  FROM crm_companies
  WHERE filename LIKE '%.json' AND id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
  FROM r
)
SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, u AS updatedAt, archived, filename
FROM ranked WHERE rn = 1
