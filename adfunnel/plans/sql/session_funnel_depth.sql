-- Per session: first day, deepest valid stage, distinct valid stages, rows.
SELECT release_session, MIN(bdp_day) AS first_day,
       MAX(CASE WHEN release_status IN ('00','01','02','03','04','05','06') THEN release_status END) AS max_stage,
       CAST(COUNT(DISTINCT CASE WHEN release_status IN ('00','01','02','03','04','05','06') THEN release_status END) AS INTEGER) AS stages,
       COUNT(*) AS rows
FROM ods_release_session WHERE release_session IS NOT NULL GROUP BY release_session
