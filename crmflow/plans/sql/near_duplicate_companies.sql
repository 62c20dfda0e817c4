-- All pairs of current companies with trigram Jaccard similarity of at least 0.8 (brute force).
WITH lco AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_companies WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
n AS (SELECT id, regexp_replace(lower(trim(json_extract_string(properties, '$.name'))), '\s+', ' ', 'g') AS nm
      FROM lco WHERE NOT coalesce(archived, false)),
g AS (SELECT id, CASE WHEN length(nm) < 3 THEN [nm]
                 ELSE list_distinct(list_transform(range(1, length(nm) - 1), lambda i: substr(nm, i, 3))) END AS grams
      FROM n WHERE nm IS NOT NULL AND nm <> ''),
p AS (SELECT a.id AS company_id_a, b.id AS company_id_b,
             len(list_intersect(a.grams, b.grams)) / len(list_distinct(list_concat(a.grams, b.grams))) AS similarity
      FROM g a JOIN g b ON a.id < b.id)
SELECT * FROM p WHERE similarity >= 0.8
