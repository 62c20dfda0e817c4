-- Per thread of current non-archived communications: counts each way, channels, span, contacts.
WITH lc AS (
  SELECT id, properties, CASE WHEN regexp_full_match(createdAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(createdAt AS TIMESTAMPTZ)) END AS createdAt, archived FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY CASE WHEN regexp_full_match(updatedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(updatedAt AS TIMESTAMPTZ)) END DESC NULLS LAST, filename DESC, properties DESC NULLS LAST, createdAt DESC NULLS LAST, archived DESC NULLS LAST) AS rn
    FROM crm_communications WHERE filename LIKE '%.json' AND id IS NOT NULL) WHERE rn = 1
),
m AS (SELECT json_extract_string(properties, '$.thread_id') AS thread_id,
             upper(trim(json_extract_string(properties, '$.direction'))) AS dir,
             json_extract_string(properties, '$.channel') AS channel,
             json_extract_string(properties, '$.contact_id') AS contact_id,
             CASE WHEN regexp_full_match(json_extract_string(properties, '$.logged_at'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN timezone('UTC', try_cast(json_extract_string(properties, '$.logged_at') AS TIMESTAMPTZ)) END AS t
      FROM lc WHERE NOT coalesce(archived, false))
SELECT thread_id, count(*) AS n_messages, count(*) FILTER (WHERE dir = 'INBOUND') AS n_inbound,
       count(*) FILTER (WHERE dir = 'OUTBOUND') AS n_outbound, count(DISTINCT channel) AS n_channels,
       min(t) AS first_at, max(t) AS last_at, count(DISTINCT contact_id) AS n_contacts
FROM m WHERE thread_id IS NOT NULL GROUP BY thread_id
