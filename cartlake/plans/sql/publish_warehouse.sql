WITH $lake, $items,
published AS (
  SELECT 'cats' AS table_name, count(*) AS row_count,
    ['categoryid', 'parentid'] AS names, [count(categoryid), count(parentid)] AS filled
  FROM raw_cats
  UNION ALL
  SELECT 'events', count(*), ['timestamp', 'visitorid', 'event', 'itemid', 'transactionid'],
    [count(ts), count(visitorid), count(event), count(itemid), count(transactionid)]
  FROM lake_events
  UNION ALL
  SELECT 'props', count(*), ['itemid', 'property', 'value', 'date'],
    [count(itemid), count(property), count(value), count(date)]
  FROM lake_props
  UNION ALL
  SELECT 'items', count(*),
    ['itemid', 'categoryid', 'parentid', 'views', 'added_to_cart', 'purchased', 'available'],
    [count(itemid), count(categoryid), count(parentid), count(views), count(added_to_cart),
      count(purchased), count(available)]
  FROM items
)
SELECT table_name, unnest(names) AS column_name, row_count, row_count - unnest(filled) AS null_count
FROM published
