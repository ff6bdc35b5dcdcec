WITH $lake,
runs AS (SELECT unnest([DATE '2024-05-04', DATE '2024-05-05', DATE '2024-05-06']) AS edition),
edition_events AS (SELECT * FROM runs JOIN lake_events ON delivered <= edition),
edition_props AS (SELECT * FROM runs JOIN dated_props ON delivered <= edition),
$facts
SELECT
  edition AS run_date,
  (SELECT count(*) FROM raw_events WHERE delivered <= r.edition) AS event_rows,
  (SELECT count(*) FROM raw_props WHERE delivered <= r.edition) AS prop_rows,
  (SELECT count(*) FROM facts f WHERE f.edition = r.edition) AS fact_rows,
  (SELECT CAST(coalesce(sum(views), 0) AS BIGINT) FROM facts f WHERE f.edition = r.edition)
    AS total_views
FROM runs r
