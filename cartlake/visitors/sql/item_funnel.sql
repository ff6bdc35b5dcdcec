WITH $lake,
viewed AS (
  SELECT visitorid, itemid, min(ts) AS viewed_at
  FROM lake_events
  WHERE event = 'view' AND visitorid IS NOT NULL AND itemid IS NOT NULL AND ts IS NOT NULL
  GROUP BY ALL
),
carted AS (
  SELECT visitorid, itemid, min(ts) AS carted_at
  FROM viewed JOIN lake_events USING (visitorid, itemid)
  WHERE event = 'addtocart' AND ts >= viewed_at
  GROUP BY ALL
),
bought AS (
  SELECT visitorid, itemid, min(ts) AS bought_at
  FROM carted JOIN lake_events USING (visitorid, itemid)
  WHERE event = 'transaction' AND ts >= carted_at
  GROUP BY ALL
)
SELECT
  itemid, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
  count(bought_at) / count(*) AS conversion
FROM viewed LEFT JOIN carted USING (visitorid, itemid) LEFT JOIN bought USING (visitorid, itemid)
GROUP BY itemid
