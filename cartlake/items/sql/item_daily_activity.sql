WITH $lake,
days AS (
  SELECT itemid, date AS event_date, $event_counts
  FROM lake_events
  WHERE itemid IS NOT NULL AND date IS NOT NULL AND event IN ('view', 'addtocart', 'transaction')
  GROUP BY itemid, date
)
SELECT
  d.*,
  CAST(sum(p.views) FILTER (WHERE d.event_date - p.event_date < 7) AS BIGINT) AS views_7d,
  CAST(sum(p.purchased) AS BIGINT) AS purchased_to_date
FROM days d JOIN days p ON p.itemid = d.itemid AND p.event_date <= d.event_date
GROUP BY ALL
