WITH $lake,
lake_columns AS (
  SELECT 'cats' AS table_name, unnest(['categoryid', 'parentid']) AS column_name
  UNION ALL SELECT 'events', unnest(['timestamp', 'visitorid', 'event', 'itemid', 'transactionid'])
  UNION ALL SELECT 'props', unnest(['itemid', 'property', 'value', 'date'])
),
cells AS (
  SELECT 'cats' AS table_name, unnest(['categoryid', 'parentid']) AS column_name,
    unnest([categoryid::TEXT, parentid::TEXT]) AS cell
  FROM raw_cats
  UNION ALL
  SELECT 'events', unnest(['timestamp', 'visitorid', 'event', 'itemid', 'transactionid']),
    unnest([ts::TEXT, visitorid::TEXT, event, itemid::TEXT, transactionid::TEXT])
  FROM lake_events
  UNION ALL
  SELECT 'props', unnest(['itemid', 'property', 'value', 'date']),
    unnest([itemid::TEXT, property, value, date::TEXT])
  FROM lake_props
),
tallies AS (
  SELECT *, CASE WHEN column_name LIKE '%id' THEN TRY_CAST(cell AS BIGINT) END AS id, count(*) AS n
  FROM cells GROUP BY ALL
)
SELECT
  table_name, column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
  coalesce(max(n) FILTER (WHERE cell IS NULL), 0) AS null_count,
  count(cell) AS distinct_count,
  first(cell ORDER BY n DESC, id, cell) FILTER (WHERE cell IS NOT NULL) AS top_value,
  coalesce(max(n) FILTER (WHERE cell IS NOT NULL), 0) AS top_count
FROM lake_columns LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name
