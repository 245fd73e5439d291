-- Devices per day by exposure count.
WITH d AS (
  SELECT bdp_day, device_num, COUNT(*) AS exposures FROM ods_release_session
  WHERE release_status = '03' AND device_num IS NOT NULL GROUP BY bdp_day, device_num
)
SELECT bdp_day, exposures, COUNT(*) AS devices FROM d GROUP BY bdp_day, exposures
