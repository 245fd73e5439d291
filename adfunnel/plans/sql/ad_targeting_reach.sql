-- Devices and target rows per ad and day.
WITH c AS (
  SELECT json_extract_string(j, '$.aid') AS aid, device_num, bdp_day FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '01'
)
SELECT aid, bdp_day, COUNT(DISTINCT device_num) AS devices, COUNT(*) AS target_rows
FROM c WHERE aid IS NOT NULL GROUP BY aid, bdp_day
