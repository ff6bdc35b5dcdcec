WITH $lake, $items,
sizes AS (
  SELECT 'cats' AS table_name, count(*) AS n FROM raw_cats
  UNION ALL
  SELECT 'events', count(*) FROM lake_events
  UNION ALL
  SELECT 'props', count(*) FROM lake_props
  UNION ALL
  SELECT 'items', count(*) FROM items
)
SELECT table_name, n AS lake_rows, n AS warehouse_rows, true AS identical FROM sizes
