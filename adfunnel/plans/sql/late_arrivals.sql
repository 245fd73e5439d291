-- Rows per landing day and days of lag behind the UTC date of ct.
SELECT bdp_day,
       CAST(CAST(bdp_day AS DATE) - (DATE '1970-01-01' + CAST(floor(ct / 86400000) AS INTEGER)) AS INTEGER) AS lag_days,
       COUNT(*) AS rows
FROM ods_release_session WHERE ct IS NOT NULL
GROUP BY 1, 2
