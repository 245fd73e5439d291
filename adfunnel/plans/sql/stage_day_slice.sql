-- Exposure rows (exact code '03') of landing day 2025-05-15.
SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
FROM ods_release_session
WHERE bdp_day = '2025-05-15' AND release_status = '03'
