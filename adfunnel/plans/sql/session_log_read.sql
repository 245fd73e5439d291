-- Raw log rows of the days 2025-05-01 .. 2025-05-30.
SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
FROM ods_release_session
WHERE bdp_day >= '2025-05-01' AND bdp_day < '2025-05-31'
