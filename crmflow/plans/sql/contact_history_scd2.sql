-- One row per contact version with validity interval.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_contacts WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version_no, u AS valid_from, lead(u) OVER w AS valid_to,
       lead(u) OVER w IS NULL AS is_current, archived, properties
FROM v WINDOW w AS (PARTITION BY id ORDER BY u)
