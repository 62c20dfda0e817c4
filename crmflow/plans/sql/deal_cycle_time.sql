-- Days from creation to first closed stage for closed current deals.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
), ld AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
s AS (SELECT id, u, json_extract_string(properties, '$.deal_stage') AS stage FROM v),
k AS (SELECT id, u, stage, lag(stage) OVER (PARTITION BY id ORDER BY u) AS prev FROM s WHERE stage IS NOT NULL),
closed AS (SELECT id, min(u) AS closed_at FROM k WHERE (prev IS NULL OR prev <> stage) AND stage IN ('closed_won', 'closed_lost') GROUP BY id),
d AS (SELECT id, createdAt, NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') AS st FROM ld WHERE NOT coalesce(archived, false))
SELECT d.id AS deal_id, CASE WHEN st = 'closed_won' THEN 'won' ELSE 'lost' END AS outcome, createdAt AS created_at, closed_at,
       (epoch_us(closed_at) - epoch_us(createdAt)) / 86400000000.0 AS cycle_days
FROM d LEFT JOIN closed USING (id) WHERE st IN ('closed_won', 'closed_lost')
