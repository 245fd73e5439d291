-- First exposure and first click time per session.
WITH f AS (
  SELECT release_session,
         MIN(CASE WHEN release_status = '03' THEN ct END) AS exposure_ct,
         MIN(CASE WHEN release_status = '04' THEN ct END) AS click_ct
  FROM ods_release_session WHERE release_session IS NOT NULL AND ct IS NOT NULL
  GROUP BY release_session
)
SELECT release_session, exposure_ct, click_ct, click_ct - exposure_ct AS delay_ms
FROM f WHERE exposure_ct IS NOT NULL AND click_ct IS NOT NULL
