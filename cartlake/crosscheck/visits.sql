-- Each visitor's events split at silences of over half an hour.
gaps AS (
  SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY visitorid ORDER BY ts) AS gap
  FROM lake_events
  WHERE visitorid IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
  SELECT *, 1 + count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY visitorid ORDER BY ts) AS n
  FROM gaps
),
visits AS (
  SELECT
    visitorid, CAST(n AS INT) AS session_no, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS event_rows, $event_counts,
    first(itemid ORDER BY ts, itemid) FILTER (WHERE itemid IS NOT NULL) AS entry_item
  FROM numbered
  GROUP BY visitorid, n
)
