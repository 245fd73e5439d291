-- Rows per raw stage text with its label from the code list.
SELECT l.release_status, c.status_label, c.status_label IS NOT NULL AS valid, l.rows
FROM (SELECT release_status, COUNT(*) AS rows FROM ods_release_session GROUP BY release_status) l
LEFT JOIN release_status_codes c ON l.release_status = c.status_code
