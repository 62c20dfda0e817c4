-- Per stage: deals entering it, deals leaving it, and days spent before leaving.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
),
s AS (SELECT id, u, json_extract_string(properties, '$.deal_stage') AS stage FROM v),
k AS (SELECT id, u, stage, lag(stage) OVER (PARTITION BY id ORDER BY u) AS prev FROM s WHERE stage IS NOT NULL),
c AS (SELECT id, u, stage FROM k WHERE prev IS NULL OR prev <> stage),
t AS (SELECT stage, u, lead(u) OVER (PARTITION BY id ORDER BY u) AS left_at FROM c)
SELECT stage AS deal_stage, count(*) AS n_entered, count(left_at) AS n_left,
       avg((epoch_us(left_at) - epoch_us(u)) / 86400000000.0) AS avg_days,
       max((epoch_us(left_at) - epoch_us(u)) / 86400000000.0) AS max_days
FROM t GROUP BY stage
