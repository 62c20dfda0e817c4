-- Top ten owners by won amount per quarter of closing.
WITH ld AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
d AS (SELECT trim(json_extract_string(properties, '$.owner_id')) AS owner_id, json_extract_string(properties, '$.close_date') AS cd,
             CASE WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(properties, '$.amount') AS DOUBLE) WHEN json_type(properties, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(properties, '$.amount')), '[+-]?\d+(\.\d+)?') THEN CAST(trim(json_extract_string(properties, '$.amount')) AS DOUBLE) END AS amt
      FROM ld WHERE NOT coalesce(archived, false) AND NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') = 'closed_won'),
q AS (SELECT strftime(CAST(try_strptime(cd, '%Y-%m-%d') AS DATE), '%Y') || '-Q' || quarter(CAST(try_strptime(cd, '%Y-%m-%d') AS DATE)) AS quarter,
             owner_id, amt FROM d
      WHERE regexp_full_match(cd, '\d{4}-\d{2}-\d{2}') AND try_strptime(cd, '%Y-%m-%d') IS NOT NULL
        AND amt IS NOT NULL AND owner_id IS NOT NULL AND owner_id <> ''),
agg AS (SELECT quarter, owner_id, sum(amt) AS won_amount, count(*) AS n_won FROM q GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY quarter ORDER BY won_amount DESC, owner_id) AS rank FROM agg)
SELECT quarter, CAST(rank AS INTEGER) AS rank, owner_id, won_amount, n_won FROM r WHERE rank <= 10
