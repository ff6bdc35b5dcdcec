WITH $lake,
edition_events AS (
  SELECT -1 AS edition, * FROM lake_events WHERE delivered < DATE '2024-05-06'
  UNION ALL SELECT 1, * FROM lake_events
),
edition_props AS (
  SELECT -1 AS edition, * FROM dated_props WHERE delivered < DATE '2024-05-06'
  UNION ALL SELECT 1, * FROM dated_props
),
$facts
SELECT * EXCLUDE (edition), CAST(sum(edition) AS BIGINT) AS delta
FROM facts
GROUP BY ALL
HAVING sum(edition) <> 0
