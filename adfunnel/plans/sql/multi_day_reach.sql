-- Distinct targeted devices over 2025-05-01 .. 2025-05-30 and active days.
SELECT sources, channels, device_type, COUNT(DISTINCT device_num) AS reach,
       CAST(COUNT(DISTINCT CASE WHEN device_num IS NOT NULL THEN bdp_day END) AS INTEGER) AS active_days
FROM ods_release_session
WHERE release_status = '01' AND bdp_day >= '2025-05-01' AND bdp_day < '2025-05-31'
GROUP BY sources, channels, device_type
