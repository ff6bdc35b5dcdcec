WITH $lake
SELECT
  CAST(date_trunc('month', date) AS DATE) AS month_start, event, count(*) AS event_rows,
  count(DISTINCT visitorid) AS visitors, count(DISTINCT itemid) AS item_count,
  count(*) FILTER (WHERE itemid IN (SELECT itemid FROM raw_props)) AS listed_rows
FROM lake_events
GROUP BY month_start, event
