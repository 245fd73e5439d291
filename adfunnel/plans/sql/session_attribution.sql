-- Sessions per ad and day of the first click, when a registration followed it.
WITH valid AS (
  SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN exts END AS j
  FROM ods_release_session WHERE release_session IS NOT NULL
), click AS (
  SELECT release_session, MIN(ct) AS click_ct FROM valid WHERE release_status = '04' GROUP BY 1
), day AS (
  SELECT release_session, click_ct, MIN(bdp_day) AS bdp_day FROM valid JOIN click USING (release_session)
  WHERE release_status = '04' AND ct = click_ct GROUP BY 1, 2
), ad AS (
  SELECT DISTINCT release_session, json_extract_string(j, '$.aid') AS aid FROM valid WHERE release_status = '01'
)
SELECT aid, bdp_day, COUNT(*) AS sessions FROM day JOIN ad USING (release_session)
WHERE aid IS NOT NULL AND EXISTS (SELECT 1 FROM valid r WHERE r.release_session = day.release_session
                                  AND r.release_status = '06' AND r.ct > click_ct)
GROUP BY aid, bdp_day
