-- Current non-archived deals and their amounts per trimmed stage.
WITH latest AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
d AS (SELECT NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') AS deal_stage, CASE WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(properties, '$.amount') AS DOUBLE) WHEN json_type(properties, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(properties, '$.amount')), '[+-]?\d+(\.\d+)?') THEN CAST(trim(json_extract_string(properties, '$.amount')) AS DOUBLE) END AS amt FROM latest WHERE NOT coalesce(archived, false))
SELECT deal_stage, count(*) AS n_deals, count(amt) AS n_with_amount, coalesce(sum(amt), 0) AS total_amount,
       sum(amt) / count(amt) AS avg_amount
FROM d GROUP BY deal_stage
