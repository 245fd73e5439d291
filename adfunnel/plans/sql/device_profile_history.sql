-- Periods in which a device kept its type and area, from its last row of each day.
WITH rows AS (
  SELECT device_num, device_type, ct, bdp_day,
         CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.area_code') END AS area_code
  FROM ods_release_session WHERE release_status = '01'
), daily AS (
  SELECT device_num, device_type, area_code, bdp_day FROM rows
  WHERE device_num IS NOT NULL AND device_type IS NOT NULL AND area_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_num, bdp_day ORDER BY ct DESC NULLS LAST, device_type DESC, area_code DESC) = 1
), changes AS (
  SELECT * FROM daily
  WINDOW w AS (PARTITION BY device_num ORDER BY bdp_day)
  QUALIFY (lag(device_type) OVER w IS NULL) OR lag(device_type) OVER w <> device_type OR lag(area_code) OVER w <> area_code
)
SELECT device_num, device_type, area_code, bdp_day AS valid_from,
       lead(bdp_day) OVER (PARTITION BY device_num ORDER BY bdp_day) AS valid_to
FROM changes
