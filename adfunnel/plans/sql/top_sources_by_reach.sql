-- Top three source and channel pairs per day by distinct targeted devices.
WITH t AS (
  SELECT bdp_day, sources, channels, COUNT(DISTINCT device_num) AS reach FROM ods_release_session
  WHERE release_status = '01' AND sources IS NOT NULL AND channels IS NOT NULL AND device_num IS NOT NULL
  GROUP BY bdp_day, sources, channels
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY bdp_day ORDER BY reach DESC, sources, channels) AS rank FROM t
)
SELECT bdp_day, CAST(rank AS INTEGER) AS rank, sources, channels, reach FROM r WHERE rank <= 3
