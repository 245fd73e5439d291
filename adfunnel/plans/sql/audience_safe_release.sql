-- Audience groups of at least ten devices, merged into wider areas where needed, ages as of 2025.
WITH c0 AS (
  SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j
  FROM ods_release_session
  WHERE release_status = '01'
), c1 AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels,
         json_extract_string(j, '$.idcard') AS idcard,
         json_extract_string(j, '$.area_code') AS area_code,
         json_extract_string(j, '$.longitude') AS longitude,
         json_extract_string(j, '$.latitude') AS latitude,
         json_extract_string(j, '$.matter_id') AS matter_id,
         json_extract_string(j, '$.model_code') AS model_code,
         json_extract_string(j, '$.model_version') AS model_version,
         json_extract_string(j, '$.aid') AS aid,
         ct, bdp_day
  FROM c0
), customer AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels, idcard,
         CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age,
         CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
         area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
  FROM c1
), profile AS (
  SELECT device_num, device_type, sources, channels, idcard, age,
         CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2'
              WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4'
              WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range,
         gender, aid, area_code, ct, bdp_day
  FROM customer
), audience AS (
  SELECT age_range, gender, device_num, CASE WHEN regexp_full_match(area_code, '[0-9]{6}') THEN area_code END AS code
  FROM profile WHERE device_num IS NOT NULL
), r6 AS (
  SELECT *, CASE WHEN code IS NOT NULL THEN count(DISTINCT device_num) OVER (PARTITION BY age_range, gender, code) ELSE 0 END AS n FROM audience
), r4 AS (
  SELECT *, left(code, 4) AS area,
         CASE WHEN code IS NOT NULL THEN count(DISTINCT device_num) OVER (PARTITION BY age_range, gender, left(code, 4)) ELSE 0 END AS m
  FROM r6 WHERE n < 10
), r2 AS (
  SELECT * EXCLUDE (area, m), left(code, 2) AS area,
         CASE WHEN code IS NOT NULL THEN count(DISTINCT device_num) OVER (PARTITION BY age_range, gender, left(code, 2)) ELSE 0 END AS m
  FROM r4 WHERE m < 10
), r0 AS (
  SELECT * EXCLUDE (area, m), '' AS area, count(DISTINCT device_num) OVER (PARTITION BY age_range, gender) AS m
  FROM r2 WHERE m < 10
), released AS (
  SELECT age_range, gender, code AS area, device_num FROM r6 WHERE n >= 10
  UNION ALL SELECT age_range, gender, area, device_num FROM r4 WHERE m >= 10
  UNION ALL SELECT age_range, gender, area, device_num FROM r2 WHERE m >= 10
  UNION ALL SELECT age_range, gender, area, device_num FROM r0 WHERE m >= 10
)
SELECT age_range, gender, area, count(DISTINCT device_num) AS devices, count(*) AS total_count
FROM released GROUP BY ALL
