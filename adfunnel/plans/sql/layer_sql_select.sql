-- Exposure detail of landing day 2025-05-17.
SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
FROM ods_release_session
WHERE bdp_day = '2025-05-17' AND release_status = '03'
