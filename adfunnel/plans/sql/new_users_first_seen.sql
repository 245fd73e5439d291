-- Accounts counted once on their first registration day.
WITH reg AS (
  SELECT json_extract_string(j, '$.user_register') AS user_id, release_session, device_num, device_type, sources, channels, ct, bdp_day
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '06'
), f AS (
  SELECT user_id, MIN(bdp_day) AS bdp_day FROM reg
  WHERE user_id IN (SELECT user_id FROM ods_release_users WHERE user_id IS NOT NULL)
  GROUP BY user_id
)
SELECT bdp_day, COUNT(*) AS new_users FROM f GROUP BY bdp_day
