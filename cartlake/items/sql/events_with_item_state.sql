WITH $lake
SELECT
  ts AS "timestamp", visitorid, event, e.itemid, transactionid,
  c.number AS categoryid, TRY_CAST(a.number AS INT) AS available
FROM lake_events e
ASOF LEFT JOIN (SELECT * FROM daily_props WHERE property = 'categoryid') c
  ON c.itemid = e.itemid AND e.date >= c.date
ASOF LEFT JOIN (SELECT * FROM daily_props WHERE property = 'available') a
  ON a.itemid = e.itemid AND e.date >= a.date
