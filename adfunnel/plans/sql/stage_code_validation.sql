-- Rows whose stage code is missing or not one of the seven valid codes.
SELECT bdp_day, release_status, COUNT(*) AS rows
FROM ods_release_session
WHERE release_status IS NULL OR NOT (release_status IN ('00','01','02','03','04','05','06'))
GROUP BY bdp_day, release_status
