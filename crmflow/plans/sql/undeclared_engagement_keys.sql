-- Keys of engagement and metadata objects outside the declared engagement columns.
WITH e AS (SELECT CASE WHEN json_type(engagement, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR') THEN TRY_CAST(round(TRY_CAST(json_extract_string(engagement, '$.id') AS DECIMAL(38,10))) AS BIGINT) END AS id, engagement, metadata FROM crm_engagements WHERE filename LIKE '%.json'),
k AS (
  SELECT 'engagement' AS source, id, unnest(json_keys(engagement)) AS key_name FROM e
  WHERE json_valid(engagement) AND json_type(engagement) = 'OBJECT'
  UNION ALL
  SELECT 'metadata', id, unnest(json_keys(metadata)) FROM e WHERE json_valid(metadata) AND json_type(metadata) = 'OBJECT'
)
SELECT source, key_name, count(*) AS n_records, count(DISTINCT id) AS n_engagements FROM k
WHERE NOT (source = 'engagement' AND key_name IN ('id', 'portalId', 'active', 'createdAt', 'lastUpdated', 'createdBy',
           'modifiedBy', 'ownerId', 'type', 'uid', 'timestamp', 'allAccessibleTeamIds', 'bodyPreview', 'queueMembershipIds',
           'bodyPreviewIsTruncated', 'bodyPreviewHtml'))
  AND NOT (source = 'metadata' AND key_name IN ('startTime', 'endTime', 'title', 'body', 'externalUrl', 'location', 'source',
           'sourceId', 'preMeetingProspectReminders', 'iCalUid', 'attendeeOwnerIds', 'guestEmails', 'videoConferenceUrl'))
GROUP BY 1, 2
