-- Registrations whose account id is missing or not in the account table.
WITH reg AS (
  SELECT json_extract_string(j, '$.user_register') AS user_id, release_session, device_num, device_type, sources, channels, ct, bdp_day
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '06'
)
SELECT user_id, release_session, device_num, sources, channels, ct, bdp_day,
       CASE WHEN user_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM reg
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM ods_release_users WHERE user_id IS NOT NULL)
