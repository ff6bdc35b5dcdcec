WITH $lake,
favourites AS (
  SELECT visitorid, itemid AS favourite_item
  FROM raw_events
  WHERE event = 'view' AND itemid IS NOT NULL
  GROUP BY visitorid, itemid
  QUALIFY row_number() OVER (PARTITION BY visitorid ORDER BY count(*) DESC, itemid) = 1
)
SELECT
  visitorid, min(ts) AS first_seen, max(ts) AS last_seen,
  count(DISTINCT date) AS active_days, count(DISTINCT itemid) AS item_count, $event_counts,
  count(DISTINCT transactionid) FILTER (WHERE event = 'transaction') AS order_count,
  favourite_item
FROM lake_events LEFT JOIN favourites USING (visitorid)
WHERE visitorid IS NOT NULL
GROUP BY visitorid, favourite_item
