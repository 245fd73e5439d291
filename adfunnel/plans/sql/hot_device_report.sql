-- Top ten devices per day by rows, with their share.
WITH d AS (
  SELECT bdp_day, device_num, COUNT(*) AS rows FROM ods_release_session
  WHERE device_num IS NOT NULL GROUP BY bdp_day, device_num
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY bdp_day ORDER BY rows DESC, device_num ASC) AS rank,
         SUM(rows) OVER (PARTITION BY bdp_day) AS day_rows
  FROM d
)
SELECT bdp_day, CAST(rank AS INTEGER) AS rank, device_num, rows, rows::DOUBLE / day_rows AS share
FROM r WHERE rank <= 10
