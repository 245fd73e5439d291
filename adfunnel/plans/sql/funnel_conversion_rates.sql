-- Daily session funnel per source and channel.
WITH s AS (
  SELECT bdp_day, sources, channels,
         COUNT(DISTINCT CASE WHEN release_status = '01' THEN release_session END) AS targeted,
         COUNT(DISTINCT CASE WHEN release_status = '03' THEN release_session END) AS exposed,
         COUNT(DISTINCT CASE WHEN release_status = '04' THEN release_session END) AS clicked,
         COUNT(DISTINCT CASE WHEN release_status = '06' THEN release_session END) AS registered
  FROM ods_release_session
  WHERE release_session IS NOT NULL AND release_status IN ('01','03','04','06')
  GROUP BY bdp_day, sources, channels
)
SELECT bdp_day, sources, channels, targeted, exposed, clicked, registered,
       CASE WHEN exposed > 0 THEN clicked::DOUBLE / exposed END AS click_rate,
       CASE WHEN clicked > 0 THEN registered::DOUBLE / clicked END AS register_rate
FROM s
