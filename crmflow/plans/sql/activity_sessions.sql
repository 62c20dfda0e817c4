-- Sessions of each contact's engagements, split by gaps over 30 minutes.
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
), le AS (SELECT * FROM ranked WHERE rn = 1), links AS (
  SELECT DISTINCT le.id AS engagement_id, t.object_type, CAST(e.value AS BIGINT) AS object_id, le.type AS engagement_type, le.ownerId,
         make_timestamp(le."timestamp" * 1000) AS activity_at
  FROM le,
       (VALUES ('contact', 'contactIds'), ('company', 'companyIds'), ('deal', 'dealIds')) t(object_type, k),
       json_each(le.associations, '$.' || t.k) e
  WHERE json_valid(le.associations) AND e.type IN ('BIGINT', 'UBIGINT')
),
l AS (SELECT object_id AS contact_id, engagement_id, activity_at FROM links WHERE object_type = 'contact' AND activity_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(activity_at) OVER w IS NULL OR activity_at - lag(activity_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM l WINDOW w AS (PARTITION BY contact_id ORDER BY activity_at, engagement_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY contact_id ORDER BY activity_at, engagement_id ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT contact_id, CAST(session_no AS INTEGER) AS session_no, min(activity_at) AS session_start, max(activity_at) AS session_end,
       count(DISTINCT engagement_id) AS n_engagements
FROM s GROUP BY 1, 2
