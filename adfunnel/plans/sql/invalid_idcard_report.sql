-- Customer rows per day by identity-card shape.
WITH c AS (
  SELECT bdp_day, json_extract_string(j, '$.idcard') AS idcard FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '01'
)
SELECT bdp_day,
       CASE WHEN idcard IS NULL THEN 'missing'
            WHEN regexp_full_match(idcard, '[0-9]{17}[0-9X]') THEN 'valid' ELSE 'malformed' END AS shape,
       COUNT(*) AS rows
FROM c GROUP BY 1, 2
