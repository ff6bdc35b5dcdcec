WITH judged AS (
  SELECT
    *,
    epoch_ms(CAST(delivered - 90 AS TIMESTAMP)) AS earliest,
    epoch_ms(CAST(delivered + 1 AS TIMESTAMP)) - 1 AS latest,
    CASE
      WHEN "timestamp" BETWEEN earliest AND latest THEN "timestamp"
      WHEN "timestamp"::HUGEINT * 1000 BETWEEN earliest AND latest THEN "timestamp" * 1000
      WHEN "timestamp" // 1000 BETWEEN earliest AND latest THEN "timestamp" // 1000
      ELSE "timestamp"
    END AS clock,
    strip_accents(lower(regexp_replace(event, '^[[:space:]]+|[[:space:]]+$', '', 'g'))) AS spelling,
    CASE WHEN spelling IN ('view', 'addtocart', 'transaction') THEN spelling ELSE event END AS name
  FROM raw_events
)
SELECT
  clock AS "timestamp", visitorid, name AS event, itemid, transactionid, delivered,
  clock IS DISTINCT FROM judged."timestamp" AS clock_repaired,
  name IS DISTINCT FROM judged.event AS name_repaired
FROM judged
