-- Per stage and length: the share of deals still in it, counting those that haven't left for as long as they were observed.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
),
s AS (SELECT id, u, json_extract_string(properties, '$.deal_stage') AS stage FROM v),
k AS (SELECT id, u, stage, lag(stage) OVER (PARTITION BY id ORDER BY u) AS prev FROM s WHERE stage IS NOT NULL),
c AS (SELECT id, u, stage FROM k WHERE (prev IS NULL OR prev <> stage) AND u < TIMESTAMP '2025-01-01'),
t AS (SELECT id, stage, u, lead(u) OVER (PARTITION BY id ORDER BY u) AS left_at FROM c),
r AS (
  SELECT *, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u
  FROM crm_deals
  WHERE filename LIKE '%.json' AND id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY u DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
  FROM r
),
stays AS (
  SELECT stage, left_at IS NOT NULL AS ended,
         (epoch_us(coalesce(left_at, CASE WHEN archived AND l.u < TIMESTAMP '2025-01-01' THEN l.u ELSE TIMESTAMP '2025-01-01' END)) - epoch_us(t.u)) // 86400000000 AS days
  FROM t LEFT JOIN ranked l ON l.id = t.id AND l.rn = 1
  WHERE stage NOT IN ('closed_won', 'closed_lost')
),
ends AS (SELECT stage, days, count(*) AS n_left FROM stays WHERE ended GROUP BY stage, days),
risk AS (SELECT e.stage, e.days, e.n_left, count(*) AS n_at_risk
         FROM ends e JOIN stays s ON s.stage = e.stage AND s.days >= e.days GROUP BY e.stage, e.days, e.n_left)
SELECT stage, CAST(days AS INTEGER) AS days, n_at_risk, n_left,
       product(1 - n_left / n_at_risk) OVER (PARTITION BY stage ORDER BY days) AS share_staying
FROM risk
