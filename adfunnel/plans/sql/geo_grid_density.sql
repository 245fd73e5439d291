-- Target rows and devices per one-degree grid cell.
WITH c AS (
  SELECT json_extract_string(j, '$.longitude') AS longitude, json_extract_string(j, '$.latitude') AS latitude, device_num
  FROM (SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j FROM ods_release_session) WHERE release_status = '01'
)
SELECT CAST(floor(CAST(longitude AS DOUBLE)) AS INTEGER) AS lon_cell,
       CAST(floor(CAST(latitude AS DOUBLE)) AS INTEGER) AS lat_cell,
       COUNT(*) AS target_rows, COUNT(DISTINCT device_num) AS devices
FROM c
WHERE regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?')
GROUP BY 1, 2
