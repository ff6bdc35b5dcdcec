-- The item fact of all rows.
edition_events AS (SELECT 1 AS edition, * FROM lake_events),
edition_props AS (SELECT 1 AS edition, * FROM dated_props),
$facts,
items AS (SELECT * EXCLUDE (edition) FROM facts)
