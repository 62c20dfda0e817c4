-- Current users with profile fields and workload counts.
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
), le AS (SELECT * FROM ranked WHERE rn = 1), lu AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_users WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
), ld AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
e AS (SELECT CAST(ownerId AS VARCHAR) AS owner_id, count(*) AS n FROM le WHERE ownerId IS NOT NULL GROUP BY 1),
d AS (SELECT trim(json_extract_string(properties, '$.owner_id')) AS owner_id, count(*) AS n FROM ld
      WHERE NOT coalesce(archived, false)
        AND (NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') IS NULL OR NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') NOT IN ('closed_won', 'closed_lost')) GROUP BY 1),
u AS (SELECT id, properties,
             NULLIF(trim(json_extract_string(properties, '$.first_name')), '') AS fn,
             NULLIF(trim(json_extract_string(properties, '$.last_name')), '') AS ln,
             lower(trim(json_extract_string(properties, '$.is_active'))) AS act FROM lu)
SELECT u.id AS owner_id, lower(trim(json_extract_string(properties, '$.email'))) AS email,
       CASE WHEN fn IS NULL AND ln IS NULL THEN NULL ELSE concat_ws(' ', fn, ln) END AS full_name,
       json_extract_string(properties, '$.team') AS team, json_extract_string(properties, '$.role') AS role,
       CASE act WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
       coalesce(e.n, 0) AS n_engagements, coalesce(d.n, 0) AS n_open_deals
FROM u LEFT JOIN e ON e.owner_id = u.id LEFT JOIN d ON d.owner_id = u.id
