-- The delivered rows of the CSV lines, under the names that the lake is derived from.
$csv_lines,
raw_cats AS (
  SELECT numbers[1] AS categoryid, numbers[2] AS parentid FROM data_lines WHERE dataset = 'cats'
),
raw_events AS (
  SELECT numbers[1] AS "timestamp", numbers[2] AS visitorid, fields[3] AS event,
    numbers[4] AS itemid, numbers[5] AS transactionid, NULL::DATE AS delivered
  FROM data_lines WHERE dataset = 'events'
),
raw_props AS (
  SELECT numbers[1] AS "timestamp", numbers[2] AS itemid, fields[3] AS property, fields[4] AS value,
    NULL::DATE AS delivered
  FROM data_lines WHERE dataset = 'props'
)
