-- The order lines with the price of their day, and the orders that they make up.
$prices,
order_lines AS (
  SELECT e.*, price
  FROM lake_events e ASOF LEFT JOIN prices p ON p.itemid = e.itemid AND e.date >= p.date
  WHERE event = 'transaction' AND transactionid IS NOT NULL
),
valued_orders AS (
  SELECT
    transactionid, min(visitorid) AS visitorid, min(ts) AS ordered_at, count(*) AS line_count,
    count(DISTINCT itemid) AS item_count, count(price) AS priced_lines,
    CAST(sum(price) AS DECIMAL(28, 2)) AS amount
  FROM order_lines
  GROUP BY transactionid
)
