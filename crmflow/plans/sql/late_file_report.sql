-- Record files that landed more than 24 hours after their folder day ended.
WITH f AS (
  SELECT filename, entity, coalesce(regexp_extract(filename, '(?:^|/)(\d{8})(?:/|$)', 1), '') AS partition_date, landed_at FROM crm_files WHERE layout IS NOT NULL
), d AS (
  SELECT *, try_strptime(partition_date, '%Y%m%d') AS day FROM f WHERE partition_date <> ''
)
SELECT filename, entity, partition_date, timezone('UTC', landed_at) AS landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0 AS hours_late
FROM d WHERE day IS NOT NULL
  AND (epoch_us(landed_at) - epoch_us(CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0 > 24
