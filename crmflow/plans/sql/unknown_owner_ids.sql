-- Owner references in current objects and engagements that match no user id.
WITH t AS (
  SELECT CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS id,
         json_extract_string(engagement, '$.type') AS type,
         CASE WHEN json_type(engagement, '$.ownerId') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.ownerId') AS DECIMAL(38,10))) AS BIGINT) END AS ownerId,
         CASE WHEN json_type(engagement, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.timestamp') AS DECIMAL(38,10))) AS BIGINT) END AS "timestamp",
         CASE WHEN json_type(engagement, '$.lastUpdated') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.lastUpdated') AS DECIMAL(38,10))) AS BIGINT) END AS lastUpdated,
         associations, metadata, attachments, filename, engagement
  FROM crm_engagements WHERE filename LIKE '%.json'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastUpdated DESC NULLS LAST, filename DESC, engagement DESC, associations DESC NULLS LAST, metadata DESC NULLS LAST, attachments DESC NULLS LAST) AS rn
  FROM t WHERE id IS NOT NULL
), le AS (SELECT * FROM ranked WHERE rn = 1), a AS (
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
d AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_communications WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
users AS (SELECT DISTINCT id FROM crm_users WHERE filename LIKE '%.json' AND id IS NOT NULL),
refs AS (
  SELECT 'contacts' AS entity, trim(json_extract_string(properties, '$.owner_id')) AS owner_id FROM a
  UNION ALL SELECT 'companies', trim(json_extract_string(properties, '$.owner_id')) FROM b
  UNION ALL SELECT 'deals', trim(json_extract_string(properties, '$.owner_id')) FROM c
  UNION ALL SELECT 'communications', trim(json_extract_string(properties, '$.owner_id')) FROM d
  UNION ALL SELECT 'engagements', CAST(ownerId AS VARCHAR) FROM le
)
SELECT entity, owner_id, count(*) AS n_refs FROM refs
WHERE owner_id IS NOT NULL AND owner_id <> '' AND owner_id NOT IN (SELECT id FROM users)
GROUP BY 1, 2
