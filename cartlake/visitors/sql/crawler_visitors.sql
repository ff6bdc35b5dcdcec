WITH $lake,
bursts AS (
  SELECT *, count(ts) OVER (
    PARTITION BY visitorid ORDER BY epoch(ts) RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING
  ) AS burst
  FROM lake_events
  WHERE event = 'view'
)
SELECT
  visitorid, max(burst) AS peak_views, count(*) AS views, count(DISTINCT itemid) AS item_count,
  count(*) / (SELECT count(*) FROM bursts) AS view_share
FROM bursts
WHERE visitorid IS NOT NULL
GROUP BY visitorid
HAVING max(burst) >= 20
