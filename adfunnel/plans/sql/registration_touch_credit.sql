-- Each registration shared evenly by the touches of its device in the 604,800,000 ms before.
WITH log AS (
  SELECT DISTINCT * FROM ods_release_session
  WHERE ct IS NOT NULL AND device_num IS NOT NULL AND NOT regexp_full_match(device_num, '0*')
), reg AS (
  SELECT *, row_number() OVER () AS id FROM log WHERE release_status = '06'
), touch AS (
  SELECT reg.id, reg.bdp_day, t.sources, t.channels, 1.0::DOUBLE / COUNT(*) OVER (PARTITION BY reg.id) AS share
  FROM reg JOIN log t ON t.device_num = reg.device_num AND t.release_status IN ('03', '04')
   AND reg.ct - t.ct BETWEEN 1 AND 604800000
)
SELECT bdp_day, sources, channels, SUM(share) AS credit, COUNT(DISTINCT id) AS registrations
FROM touch GROUP BY bdp_day, sources, channels
