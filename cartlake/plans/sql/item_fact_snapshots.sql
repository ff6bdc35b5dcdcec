WITH $lake,
month_ends AS (
  SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30'])
    AS edition
),
edition_events AS (SELECT * FROM month_ends JOIN lake_events ON date <= edition),
edition_props AS (SELECT * FROM month_ends JOIN dated_props ON date <= edition),
$facts
SELECT edition AS snapshot_date, * EXCLUDE (edition) FROM facts
