-- The distinct items of each order.
order_items AS (
  SELECT DISTINCT transactionid, itemid
  FROM raw_events
  WHERE event = 'transaction' AND transactionid IS NOT NULL AND itemid IS NOT NULL
),
item_pairs AS (
  SELECT a.itemid, b.itemid AS other_item, count(*) AS shared_orders
  FROM order_items a
  JOIN order_items b ON a.transactionid = b.transactionid AND a.itemid <> b.itemid
  GROUP BY a.itemid, b.itemid
  HAVING count(*) >= 2
)
