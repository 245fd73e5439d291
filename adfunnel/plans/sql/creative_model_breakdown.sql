-- Target rows and devices per creative and model version per day.
WITH c AS (
  SELECT json_extract_string(j, '$.matter_id') AS matter_id, json_extract_string(j, '$.model_code') AS model_code, json_extract_string(j, '$.model_version') AS model_version,
         device_num, bdp_day
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '01'
)
SELECT matter_id, model_code, model_version, bdp_day, COUNT(*) AS target_rows,
       COUNT(DISTINCT device_num) AS devices
FROM c GROUP BY matter_id, model_code, model_version, bdp_day
