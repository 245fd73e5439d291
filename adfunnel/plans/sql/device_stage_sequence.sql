-- Valid stage codes per device and day ordered by time (NULL last), then code.
SELECT device_num, bdp_day, list(release_status ORDER BY ct ASC NULLS LAST, release_status) AS stages,
       COUNT(*) AS rows
FROM ods_release_session
WHERE device_num IS NOT NULL AND release_status IN ('00','01','02','03','04','05','06')
GROUP BY device_num, bdp_day
