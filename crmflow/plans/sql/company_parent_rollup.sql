WITH RECURSIVE lt AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_companies WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
ids AS (SELECT id FROM lt),
edges AS (
  SELECT lt.id AS node, CASE WHEN t.id IS NOT NULL AND t.id <> lt.id THEN t.id END AS target
  FROM lt LEFT JOIN ids t ON t.id = NULLIF(trim(json_extract_string(lt.properties, '$.parent_company_id')), '')
),
walk(node, cur, hops, path) AS (
  SELECT node, node, 0, [node] FROM edges
  UNION ALL
  SELECT w.node, e.target, w.hops + 1, list_append(w.path, e.target)
  FROM walk w JOIN edges e ON e.node = w.cur
  WHERE e.target IS NOT NULL AND NOT list_contains(w.path, e.target)
),
ends AS (
  SELECT w.node, w.cur, w.hops FROM walk w JOIN edges e ON e.node = w.cur WHERE e.target IS NULL
),
res AS (SELECT edges.node, ends.cur AS root, CAST(ends.hops AS INTEGER) AS hops FROM edges LEFT JOIN ends USING (node))
, sizes AS (SELECT root, count(*) AS group_size FROM res WHERE root IS NOT NULL GROUP BY root)
SELECT node AS company_id, res.root AS ultimate_parent_id, hops AS depth, group_size
FROM res LEFT JOIN sizes USING (root)
