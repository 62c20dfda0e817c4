-- Contacts linked to bounced emails, with count, last time and current email.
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
), lc AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_contacts WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
b AS (SELECT id FROM le WHERE type = 'EMAIL' AND upper(trim(json_extract_string(metadata, '$.status'))) = 'BOUNCED'),
l AS (SELECT CAST(object_id AS VARCHAR) AS contact_id, engagement_id, activity_at FROM links
      WHERE object_type = 'contact' AND engagement_id IN (SELECT id FROM b))
SELECT l.contact_id, count(DISTINCT l.engagement_id) AS n_bounced, max(l.activity_at) AS last_bounced_at,
       lower(trim(json_extract_string(any_value(lc.properties), '$.email'))) AS email
FROM l LEFT JOIN lc ON lc.id = l.contact_id GROUP BY l.contact_id
