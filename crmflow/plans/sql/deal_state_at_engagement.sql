-- Each engagement with a deal, and the deal's newest version at that time.
WITH t AS (
  SELECT CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS id,
         json_extract_string(engagement, '$.type') AS type,
         CASE WHEN json_type(engagement, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.timestamp') AS DECIMAL(38,10))) AS BIGINT) END AS "timestamp",
         CASE WHEN json_type(engagement, '$.lastUpdated') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.lastUpdated') AS DECIMAL(38,10))) AS BIGINT) END AS lastUpdated,
         associations, filename, engagement
  FROM crm_engagements WHERE filename LIKE '%.json'
), current AS (
  SELECT * FROM t WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastUpdated DESC NULLS LAST, filename DESC, engagement DESC, associations DESC NULLS LAST) = 1
), links AS (
  SELECT DISTINCT c.id AS engagement_id, CAST(CAST(e.value AS BIGINT) AS VARCHAR) AS deal_id, c.type AS engagement_type,
         make_timestamp(c."timestamp" * 1000) AS activity_at
  FROM current c, json_each(c.associations, '$.dealIds') e
  WHERE json_valid(c.associations) AND e.type IN ('BIGINT', 'UBIGINT') AND c."timestamp" IS NOT NULL
), v AS (
  SELECT id, u AS version_at, properties, archived FROM (
    SELECT *, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL)
  WHERE u IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, u ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) = 1
)
SELECT l.engagement_id, l.deal_id, l.engagement_type, l.activity_at, v.version_at,
       nullif(trim(json_extract_string(v.properties, '$.deal_stage')), '') AS deal_stage,
       CASE WHEN json_type(v.properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(v.properties, '$.amount') AS DOUBLE)
            WHEN json_type(v.properties, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v.properties, '$.amount')), '[+-]?\d+(\.\d+)?') THEN CAST(trim(json_extract_string(v.properties, '$.amount')) AS DOUBLE) END AS amount,
       v.archived
FROM links l ASOF LEFT JOIN v ON l.deal_id = v.id AND l.activity_at >= v.version_at
