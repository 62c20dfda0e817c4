-- Attachments with an integer id of current engagements.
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
), le AS (SELECT * FROM ranked WHERE rn = 1)
SELECT DISTINCT le.id AS engagement_id, CAST(json_extract(e.value, '$.id') AS BIGINT) AS attachment_id, le.type AS engagement_type
FROM le, json_each(le.attachments) e
WHERE json_valid(le.attachments) AND e.type = 'OBJECT' AND json_type(e.value, '$.id') IN ('BIGINT', 'UBIGINT')
