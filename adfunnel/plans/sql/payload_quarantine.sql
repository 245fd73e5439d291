-- Stage 01/06 rows whose payload is missing or not one valid JSON object.
SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day,
       CASE WHEN exts IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM ods_release_session
WHERE release_status IN ('01', '06')
  AND (exts IS NULL OR NOT json_valid(exts) OR json_type(exts) <> 'OBJECT')
