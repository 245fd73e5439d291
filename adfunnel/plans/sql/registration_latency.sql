-- First registration time vs account creation time per matched account.
WITH reg AS (
  SELECT json_extract_string(j, '$.user_register') AS user_id, release_session, device_num, device_type, sources, channels, ct, bdp_day
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '06'
), r AS (
  SELECT user_id, MIN(ct) AS first_register_ct FROM reg WHERE user_id IS NOT NULL AND ct IS NOT NULL GROUP BY user_id
), u AS (
  SELECT user_id, MIN(ctime) AS ctime FROM ods_release_users WHERE user_id IS NOT NULL AND ctime IS NOT NULL GROUP BY user_id
)
SELECT r.user_id, r.first_register_ct, u.ctime, u.ctime - r.first_register_ct AS latency_ms
FROM r JOIN u ON r.user_id = u.user_id
