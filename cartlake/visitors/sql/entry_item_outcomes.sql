WITH $lake, $visits
SELECT
  entry_item AS itemid,
  count(*) AS visits,
  count(*) FILTER (WHERE event_rows = 1) AS bounces,
  count(*) FILTER (WHERE added_to_cart > 0) AS carting_visits,
  count(*) FILTER (WHERE purchased > 0) AS buying_visits,
  buying_visits / count(*) AS conversion
FROM visits
WHERE entry_item IS NOT NULL
GROUP BY entry_item
