WITH $lake, $items,
totals AS (
  SELECT
    unnest(['view', 'addtocart', 'transaction']) AS event,
    unnest([sum(views), sum(added_to_cart), sum(purchased)]) AS total
  FROM items
),
figures AS (
  SELECT
    event, count(e.event) AS log_rows, count(e.event) - count(itemid) AS null_item_rows,
    count(itemid) FILTER (WHERE itemid NOT IN (SELECT itemid FROM items)) AS dropped_rows,
    CAST(coalesce(total, 0) AS BIGINT) AS fact_total
  FROM totals LEFT JOIN raw_events e USING (event)
  GROUP BY event, total
)
SELECT
  event, log_rows, null_item_rows, dropped_rows,
  fact_total + null_item_rows + dropped_rows - log_rows AS overcount, fact_total
FROM figures
