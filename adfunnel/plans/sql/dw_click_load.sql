-- Click detail.
WITH click AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
  FROM ods_release_session
  WHERE release_status = '04' AND bdp_day >= '2025-05-01' AND bdp_day < '2025-05-31'
)
SELECT * FROM click
