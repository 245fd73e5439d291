-- Targeted devices and rows by area, age band and gender.
WITH c AS (
  SELECT json_extract_string(j, '$.area_code') AS area_code, json_extract_string(j, '$.idcard') AS idcard, device_num
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '01'
), a AS (
  SELECT area_code, CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender, device_num FROM c
)
SELECT area_code, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range, gender, COUNT(DISTINCT device_num) AS devices, COUNT(*) AS target_rows
FROM a GROUP BY 1, 2, 3
