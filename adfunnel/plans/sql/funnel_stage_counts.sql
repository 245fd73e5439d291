-- Rows, devices and sessions per day and raw stage text.
SELECT bdp_day, release_status, COUNT(*) AS rows, COUNT(DISTINCT device_num) AS devices,
       COUNT(DISTINCT release_session) AS sessions
FROM ods_release_session GROUP BY bdp_day, release_status
