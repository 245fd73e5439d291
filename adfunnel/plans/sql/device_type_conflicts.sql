-- Devices with two or more device types on one day.
SELECT bdp_day, device_num, list_sort(list(DISTINCT device_type)) AS types, COUNT(*) AS rows
FROM ods_release_session
WHERE device_num IS NOT NULL AND device_type IS NOT NULL
GROUP BY bdp_day, device_num
HAVING COUNT(DISTINCT device_type) >= 2
