-- Cohorts of first-targeted devices and their returns after one and seven days.
WITH dd AS (
  SELECT DISTINCT device_num, bdp_day FROM ods_release_session
  WHERE release_status = '01' AND device_num IS NOT NULL
), c AS (
  SELECT device_num, MIN(bdp_day) AS cohort_day FROM dd GROUP BY device_num
), last AS (SELECT MAX(bdp_day) AS last_day FROM ods_release_session)
SELECT c.cohort_day, COUNT(*) AS devices,
       CASE WHEN strftime(CAST(c.cohort_day AS DATE) + 1, '%Y-%m-%d') <= MAX(last.last_day)
            THEN COUNT(d1.device_num) END AS retained_d1,
       CASE WHEN strftime(CAST(c.cohort_day AS DATE) + 7, '%Y-%m-%d') <= MAX(last.last_day)
            THEN COUNT(d7.device_num) END AS retained_d7
FROM c CROSS JOIN last
LEFT JOIN dd d1 ON d1.device_num = c.device_num AND d1.bdp_day = strftime(CAST(c.cohort_day AS DATE) + 1, '%Y-%m-%d')
LEFT JOIN dd d7 ON d7.device_num = c.device_num AND d7.bdp_day = strftime(CAST(c.cohort_day AS DATE) + 7, '%Y-%m-%d')
GROUP BY c.cohort_day
