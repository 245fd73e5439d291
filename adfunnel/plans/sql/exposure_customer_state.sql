-- Every exposure with the latest earlier target-customer row of its device key, ages as of 2025.
WITH exposure AS (
  SELECT *, row_number() OVER () AS n FROM ods_release_session WHERE release_status = '03'
), state AS (
  SELECT e.n, c.ct AS state_ct,
         CASE WHEN json_valid(c.exts) AND json_type(c.exts) = 'OBJECT' THEN c.exts END AS j
  FROM exposure e JOIN ods_release_session c
    ON c.release_status = '01' AND c.sources = e.sources AND c.channels = e.channels
   AND c.device_type = e.device_type AND c.device_num = e.device_num AND c.ct <= e.ct
  QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY c.ct DESC, c.release_session DESC NULLS LAST, c.exts DESC NULLS LAST) = 1
), parsed AS (
  SELECT n, state_ct, json_extract_string(j, '$.idcard') AS idcard,
         json_extract_string(j, '$.area_code') AS area_code, json_extract_string(j, '$.aid') AS aid
  FROM state
), aged AS (
  SELECT *, 2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS age FROM parsed
)
SELECT e.release_session, e.device_num, e.device_type, e.sources, e.channels, e.ct, e.bdp_day, a.state_ct,
       CASE WHEN a.n IS NULL THEN NULL WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2'
            WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4'
            WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range,
       CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
       a.area_code, a.aid
FROM exposure e LEFT JOIN aged a USING (n)
