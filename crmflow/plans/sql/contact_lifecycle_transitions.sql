-- Transitions between consecutive non-empty lifecycle values of each contact.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_contacts WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
),
l AS (SELECT id, u, NULLIF(lower(trim(json_extract_string(properties, '$.lifecycle'))), '') AS life FROM v),
k AS (SELECT id, lag(life) OVER (PARTITION BY id ORDER BY u) AS from_lifecycle, life AS to_lifecycle FROM l WHERE life IS NOT NULL)
SELECT from_lifecycle, to_lifecycle, count(*) AS n_transitions, count(DISTINCT id) AS n_contacts
FROM k WHERE from_lifecycle IS NOT NULL AND from_lifecycle <> to_lifecycle
GROUP BY 1, 2
