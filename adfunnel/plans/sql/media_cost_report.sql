-- Bids by day, source and channel; won bids are those whose session was exposed.
WITH bid AS (
  SELECT *, CASE WHEN json_valid(exts) AND json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.bid_price') END AS p
  FROM (SELECT DISTINCT * FROM ods_release_session WHERE release_status = '02')
), has AS (
  SELECT DISTINCT release_session AS s, release_status AS code FROM ods_release_session WHERE release_session IS NOT NULL
), flagged AS (
  SELECT bdp_day, sources, channels,
         CASE WHEN regexp_full_match(p, '[0-9]+(\.[0-9]+)?') THEN p::DOUBLE END AS price,
         EXISTS (SELECT 1 FROM has WHERE s = release_session AND code = '03') AS won,
         EXISTS (SELECT 1 FROM has WHERE s = release_session AND code = '04') AS c,
         EXISTS (SELECT 1 FROM has WHERE s = release_session AND code = '06') AS r
  FROM bid
), g AS (
  SELECT bdp_day, sources, channels, COUNT(*) AS bids, COUNT(*) FILTER (won) AS won,
         COUNT(*) FILTER (won AND c) AS clicked, COUNT(*) FILTER (won AND r) AS registered,
         COALESCE(SUM(price) FILTER (won), 0)::DOUBLE AS spend
  FROM flagged GROUP BY bdp_day, sources, channels
)
SELECT *, spend / NULLIF(clicked, 0) AS cost_per_click, spend / NULLIF(registered, 0) AS cost_per_registration FROM g
