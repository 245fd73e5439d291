-- Registrations paired with account rows of the same id.
WITH reg AS (
  SELECT CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT'
              THEN json_extract_string(exts, '$.user_register') END AS user_id,
         release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
  FROM ods_release_session
  WHERE release_status = '06' AND bdp_day >= '2025-05-01' AND bdp_day < '2025-05-31'
)
SELECT r.user_id, r.device_num, r.device_type, r.sources, r.channels, r.bdp_day, u.ctime
FROM reg r JOIN ods_release_users u ON r.user_id = u.user_id
