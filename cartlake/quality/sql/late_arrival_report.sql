WITH $lake,
lags AS (
  SELECT 'events' AS dataset, delivered, delivered - date AS days FROM lake_events
  UNION ALL SELECT 'props', delivered, delivered - date FROM lake_props
)
SELECT
  dataset, delivered, count(*) AS row_count, count(*) - count(days) AS undated_rows,
  count(*) FILTER (WHERE days < 0) AS future_rows, count(*) FILTER (WHERE days > 1) AS late_rows,
  CAST(list(days ORDER BY days NULLS LAST)[(99 * count(days) + 99) // 100] AS INT) AS p99_lag
FROM lags
GROUP BY dataset, delivered
