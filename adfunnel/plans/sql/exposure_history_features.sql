-- Exposures with what their device and placement did in the seven days before.
WITH touch AS (
  SELECT DISTINCT * FROM ods_release_session WHERE ct IS NOT NULL AND release_status IN ('03', '04')
), counted AS (
  SELECT *,
         count(*) FILTER (release_status = '03') OVER device AS device_exposures,
         count(*) FILTER (release_status = '04') OVER device AS device_clicks,
         ct - max(ct) FILTER (release_status = '03') OVER device AS last_exposure_ms,
         count(*) FILTER (release_status = '03') OVER placement AS placement_exposures,
         count(*) FILTER (release_status = '04') OVER placement AS placement_clicks
  FROM touch
  WINDOW device AS (PARTITION BY device_num ORDER BY ct RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING),
         placement AS (PARTITION BY sources, channels ORDER BY ct RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
)
SELECT release_session, device_num, sources, channels, ct,
       CASE WHEN single THEN device_exposures END AS device_exposures,
       CASE WHEN single THEN device_clicks END AS device_clicks,
       CASE WHEN single THEN last_exposure_ms END AS last_exposure_ms,
       CASE WHEN placed THEN placement_exposures END AS placement_exposures,
       CASE WHEN placed THEN placement_clicks END AS placement_clicks,
       coalesce(release_session IN (SELECT release_session FROM touch WHERE release_status = '04' AND release_session IS NOT NULL), false) AS clicked
FROM (SELECT *, device_num IS NOT NULL AND NOT regexp_full_match(device_num, '0*') AS single,
             sources IS NOT NULL AND channels IS NOT NULL AS placed FROM counted)
WHERE release_status = '03'
