-- BM25 scores of current messages and emails for three phrases, by a full scan.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u
  FROM crm_communications WHERE filename LIKE '%.json' AND id IS NOT NULL
), e AS (
  SELECT CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS id,
         CASE WHEN json_type(engagement, '$.lastUpdated') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.lastUpdated') AS DECIMAL(38,10))) AS BIGINT) END AS lastUpdated,
         json_extract_string(engagement, '$.type') AS type, *
  FROM crm_engagements WHERE filename LIKE '%.json'
), m AS (
  SELECT 'communication' AS source, id AS message_id, coalesce(json_extract_string(properties, '$.body'), '') AS text, archived AS gone FROM c
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) = 1
  UNION ALL
  SELECT 'email', CAST(id AS VARCHAR), coalesce(json_extract_string(metadata, '$.subject'), '') || ' ' || coalesce(json_extract_string(metadata, '$.text'), ''), type IS DISTINCT FROM 'EMAIL'
  FROM e WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lastUpdated DESC NULLS LAST, filename DESC, engagement DESC, type DESC, associations DESC NULLS LAST, metadata DESC NULLS LAST) = 1
), split AS (
  SELECT source, message_id, regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+') AS terms FROM m WHERE NOT coalesce(gone, false)
), totals AS (SELECT count(*) AS messages, avg(len(terms)) AS mean FROM split),
uses AS (
  SELECT source, message_id, len(terms) AS length, term, count(*) AS f
  FROM (SELECT *, unnest(terms) AS term FROM split) GROUP BY ALL
), known AS (SELECT term, count(*) AS n FROM uses GROUP BY term),
asked AS (
  SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{Nd}]+')) AS term
  FROM (VALUES ('contract renewal'), ('security review approval'), ('Déjà vu')) p(phrase)
), scored AS (
  SELECT phrase, source, message_id, round(sum(ln(1 + (messages - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM asked JOIN known USING (term) JOIN uses USING (term), totals GROUP BY phrase, source, message_id
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, source, message_id) AS INTEGER) AS rank, source, message_id, score
FROM scored QUALIFY rank <= 10
