-- Every numeric change of amount between consecutive versions having an amount.
WITH v AS (
  SELECT id, u, properties, archived FROM (
    SELECT id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END AS u, properties, archived,
           row_number() OVER (PARTITION BY id, CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END ORDER BY filename DESC, properties DESC NULLS LAST, archived DESC NULLS LAST, createdAt DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1 AND u IS NOT NULL
),
a AS (SELECT id, u, CASE WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(properties, '$.amount') AS DOUBLE) WHEN json_type(properties, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(properties, '$.amount')), '[+-]?\d+(\.\d+)?') THEN CAST(trim(json_extract_string(properties, '$.amount')) AS DOUBLE) END AS amt FROM v),
k AS (SELECT id, u, amt, lag(amt) OVER (PARTITION BY id ORDER BY u) AS prev FROM a WHERE amt IS NOT NULL),
c AS (SELECT * FROM k WHERE prev IS NOT NULL AND prev <> amt)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY u) AS INTEGER) AS seq, prev AS old_amount, amt AS new_amount,
       u AS changed_at, CASE WHEN prev <> 0 THEN (amt - prev) / prev END AS pct_change
FROM c
