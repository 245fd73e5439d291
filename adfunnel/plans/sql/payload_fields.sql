-- Payload keys of every log row; NULL unless exts is one valid JSON object.
WITH p AS (
  SELECT release_session, release_status, bdp_day,
         CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j
  FROM ods_release_session
)
SELECT release_session, release_status, bdp_day,
       json_extract_string(j, '$.idcard') AS idcard,
       json_extract_string(j, '$.area_code') AS area_code,
       json_extract_string(j, '$.longitude') AS longitude,
       json_extract_string(j, '$.latitude') AS latitude,
       json_extract_string(j, '$.matter_id') AS matter_id,
       json_extract_string(j, '$.model_code') AS model_code,
       json_extract_string(j, '$.model_version') AS model_version,
       json_extract_string(j, '$.aid') AS aid,
       json_extract_string(j, '$.user_register') AS user_register
FROM p
