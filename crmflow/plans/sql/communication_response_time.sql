-- First later outbound reply in the same thread for each inbound message.
WITH lc AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_communications WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
m AS (SELECT id, json_extract_string(properties, '$.thread_id') AS thread_id,
             upper(trim(json_extract_string(properties, '$.direction'))) AS dir,
             json_extract_string(properties, '$.owner_id') AS owner_id,
             CASE WHEN regexp_full_match(json_extract_string(properties, '$.logged_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(json_extract_string(properties, '$.logged_at') AS TIMESTAMPTZ)) END AS t
      FROM lc WHERE NOT coalesce(archived, false)),
v AS (SELECT * FROM m WHERE thread_id IS NOT NULL AND t IS NOT NULL),
r AS (
  SELECT i.id, i.thread_id, i.t AS inbound_at, o.id AS reply_id, o.t AS replied_at, o.owner_id AS reply_owner_id,
         row_number() OVER (PARTITION BY i.id ORDER BY o.t, o.id) AS rn
  FROM v i LEFT JOIN v o ON o.thread_id = i.thread_id AND o.dir = 'OUTBOUND' AND o.t > i.t
  WHERE i.dir = 'INBOUND'
)
SELECT id, thread_id, inbound_at, reply_id, replied_at, reply_owner_id,
       (epoch_us(replied_at) - epoch_us(inbound_at)) / 60000000.0 AS response_minutes
FROM r WHERE rn = 1
