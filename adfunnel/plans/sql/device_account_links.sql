-- Devices registering two or more distinct accounts.
WITH reg AS (
  SELECT json_extract_string(j, '$.user_register') AS user_id, release_session, device_num, device_type, sources, channels, ct, bdp_day
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '06'
)
SELECT device_num, COUNT(DISTINCT user_id) AS accounts, MIN(bdp_day) AS first_day, MAX(bdp_day) AS last_day
FROM reg WHERE device_num IS NOT NULL AND user_id IS NOT NULL
GROUP BY device_num HAVING COUNT(DISTINCT user_id) >= 2
