-- Deals open at the end of each day of 2024 and the amount they carry.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
state AS (
  SELECT days.day, v.id, v.archived, v.properties,
         row_number() OVER (PARTITION BY days.day, v.id ORDER BY v.u DESC) AS rn
  FROM days JOIN v ON v.u < days.day + INTERVAL 1 DAY
), open_state AS (
  SELECT day, CASE WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(properties, '$.amount') AS DOUBLE) WHEN json_type(properties, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(properties, '$.amount')), '[+-]?\d+(\.\d+)?') THEN CAST(trim(json_extract_string(properties, '$.amount')) AS DOUBLE) END AS amt FROM state
  WHERE rn = 1 AND NOT coalesce(archived, false)
    AND (NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') IS NULL OR NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') NOT IN ('closed_won', 'closed_lost'))
)
SELECT days.day, count(o.day) AS n_open, count(o.amt) AS n_with_amount, coalesce(sum(o.amt), 0) AS open_amount
FROM days LEFT JOIN open_state o ON o.day = days.day GROUP BY days.day
