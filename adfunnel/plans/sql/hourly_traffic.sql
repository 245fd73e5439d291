-- Rows per landing day, UTC hour of ct and valid stage.
SELECT bdp_day, CAST(floor(ct / 3600000) % 24 AS INTEGER) AS hour, release_status, COUNT(*) AS rows
FROM ods_release_session WHERE release_status IN ('00','01','02','03','04','05','06')
GROUP BY 1, 2, 3
