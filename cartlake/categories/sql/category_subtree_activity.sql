WITH $lake, $ancestors
SELECT
  ancestorid AS categoryid, count(DISTINCT i.itemid) AS item_count, $event_counts,
  count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers
FROM ancestors a
LEFT JOIN item_categories i ON i.categoryid = a.categoryid
LEFT JOIN raw_events e ON e.itemid = i.itemid
WHERE ancestorid IN (SELECT categoryid FROM raw_cats)
GROUP BY ancestorid
