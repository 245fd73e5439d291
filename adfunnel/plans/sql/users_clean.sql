-- One row per account id.
SELECT user_id, MIN(ctime) AS ctime, COUNT(*) AS copies FROM ods_release_users
WHERE user_id IS NOT NULL GROUP BY user_id
