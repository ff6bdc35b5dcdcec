WITH $lake,
views AS (
  SELECT DISTINCT visitorid, ts, itemid
  FROM lake_events
  WHERE event = 'view' AND visitorid IS NOT NULL AND ts IS NOT NULL AND itemid IS NOT NULL
),
steps AS (
  SELECT lag(itemid) OVER w AS from_item, itemid AS to_item,
    epoch(ts) - lag(epoch(ts)) OVER w AS gap
  FROM views
  WINDOW w AS (PARTITION BY visitorid ORDER BY ts, itemid)
)
SELECT
  from_item, to_item, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS probability
FROM steps
WHERE from_item <> to_item AND gap <= 1800
GROUP BY from_item, to_item
