WITH $lake,
weeks AS (
  SELECT itemid, CAST(date_trunc('week', date) AS DATE) AS week_start,
    count(DISTINCT visitorid) AS n
  FROM lake_events
  WHERE event = 'view' AND itemid IS NOT NULL AND visitorid IS NOT NULL AND date IS NOT NULL
  GROUP BY ALL
),
gains AS (
  SELECT w.week_start, w.itemid, w.n AS viewers, coalesce(p.n, 0) AS previous_viewers,
    viewers - previous_viewers AS gain
  FROM weeks w LEFT JOIN weeks p ON p.itemid = w.itemid AND p.week_start = w.week_start - 7
)
SELECT
  week_start,
  CAST(row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, itemid) AS INT) AS item_rank,
  itemid, viewers, previous_viewers, gain
FROM gains
WHERE gain > 0
QUALIFY item_rank <= 20
