-- Rows, distinct rows and surplus copies per day.
WITH g AS (
  SELECT bdp_day, COUNT(*) AS n FROM ods_release_session
  GROUP BY release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
)
SELECT bdp_day, SUM(n)::BIGINT AS rows, COUNT(*) AS distinct_rows, (SUM(n) - COUNT(*))::BIGINT AS extra_copies
FROM g GROUP BY bdp_day
