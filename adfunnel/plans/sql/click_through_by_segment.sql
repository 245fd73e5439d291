-- Click-through of exposed sessions by source, age band and gender of their 01 rows.
WITH o AS (
  SELECT release_session, MAX(CASE WHEN release_status = '04' THEN 1 ELSE 0 END) AS clicked
  FROM ods_release_session
  WHERE release_session IS NOT NULL AND release_status IN ('03','04')
  GROUP BY release_session HAVING MAX(CASE WHEN release_status = '03' THEN 1 ELSE 0 END) = 1
), c AS (
  SELECT release_session, sources, json_extract_string(j, '$.idcard') AS idcard FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '01'
), a AS (
  SELECT release_session, sources, CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender FROM c
), seg AS (
  SELECT DISTINCT release_session, sources, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range, gender FROM a
  WHERE release_session IS NOT NULL
)
SELECT seg.sources, seg.age_range, seg.gender, COUNT(*) AS exposed_sessions,
       SUM(o.clicked)::BIGINT AS clicked_sessions, SUM(o.clicked)::DOUBLE / COUNT(*) AS ctr
FROM o JOIN seg ON o.release_session = seg.release_session
GROUP BY seg.sources, seg.age_range, seg.gender
