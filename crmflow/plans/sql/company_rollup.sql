-- Per current company: contacts, deals, open pipeline and won amount.
WITH lco AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_companies WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
), lct AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_contacts WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
), ld AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_deals WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
c AS (SELECT id FROM lco WHERE NOT coalesce(archived, false)),
ct AS (SELECT trim(json_extract_string(properties, '$.company_id')) AS cid, count(*) AS n FROM lct WHERE NOT coalesce(archived, false) GROUP BY 1),
d AS (SELECT trim(json_extract_string(properties, '$.company_id')) AS cid, NULLIF(trim(json_extract_string(properties, '$.deal_stage')), '') AS st, CASE WHEN json_type(properties, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(properties, '$.amount') AS DOUBLE) WHEN json_type(properties, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(properties, '$.amount')), '[+-]?\d+(\.\d+)?') THEN CAST(trim(json_extract_string(properties, '$.amount')) AS DOUBLE) END AS amt
      FROM ld WHERE NOT coalesce(archived, false)),
da AS (SELECT cid, count(*) AS n_deals,
              count(*) FILTER (WHERE st IS NULL OR st NOT IN ('closed_won', 'closed_lost')) AS n_open,
              coalesce(sum(amt) FILTER (WHERE st IS NULL OR st NOT IN ('closed_won', 'closed_lost')), 0) AS open_amount,
              coalesce(sum(amt) FILTER (WHERE st = 'closed_won'), 0) AS won_amount
       FROM d GROUP BY cid)
SELECT c.id AS company_id, coalesce(ct.n, 0) AS n_contacts, coalesce(da.n_deals, 0) AS n_deals,
       coalesce(da.n_open, 0) AS n_open_deals, coalesce(da.open_amount, 0) AS open_amount, coalesce(da.won_amount, 0) AS won_amount
FROM c LEFT JOIN ct ON ct.cid = c.id LEFT JOIN da ON da.cid = c.id
