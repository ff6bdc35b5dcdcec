-- The lake's tables, and the derivations that several queries share.
lake_events AS (
  SELECT
    CASE WHEN "timestamp" // 1000 BETWEEN -62135596800 AND 253402300799
      THEN make_timestamp("timestamp" // 1000 * 1000000) END AS ts,
    CAST(ts AS DATE) AS date,
    visitorid, event, itemid, transactionid, delivered, "timestamp" AS millis
  FROM raw_events
),
lake_props AS (
  SELECT
    itemid, property, value, delivered, "timestamp" AS millis,
    CASE WHEN "timestamp" // 1000 BETWEEN -62135596800 AND 253402300799
      THEN CAST(make_timestamp("timestamp" // 1000 * 1000000) AS DATE) END AS date,
    CASE WHEN regexp_full_match(value, '[[:space:]]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[[:space:]]*')
      THEN TRY_CAST(
        regexp_extract(value, '-') || '0' || regexp_extract(value, '^[^0-9.]*([0-9]*)', 1) AS BIGINT
      ) END AS number
  FROM raw_props
),
dated_props AS (
  SELECT * FROM lake_props WHERE itemid IS NOT NULL AND property IS NOT NULL AND date IS NOT NULL
),
latest_props AS (
  SELECT * FROM dated_props p
  WHERE NOT EXISTS (
    SELECT 1 FROM dated_props newer
    WHERE newer.itemid = p.itemid AND newer.property = p.property AND newer.date > p.date
  )
),
daily_props AS (
  SELECT * FROM dated_props
  QUALIFY row_number() OVER (PARTITION BY itemid, property, date ORDER BY value DESC NULLS LAST) = 1
),
current_props AS (
  SELECT * FROM daily_props
  QUALIFY row_number() OVER (PARTITION BY itemid, property ORDER BY date DESC) = 1
),
item_categories AS (
  SELECT itemid, number AS categoryid FROM current_props WHERE property = 'categoryid'
),
item_counts AS (
  SELECT itemid, $event_counts
  FROM raw_events
  WHERE itemid IS NOT NULL AND event IN ('view', 'addtocart', 'transaction')
  GROUP BY itemid
),
first_parents AS (
  SELECT categoryid, min(parentid) AS parentid
  FROM raw_cats WHERE categoryid IS NOT NULL GROUP BY categoryid
)
