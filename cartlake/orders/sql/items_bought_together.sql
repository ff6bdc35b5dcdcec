WITH $order_items,
item_orders AS (SELECT itemid, count(*) AS n FROM order_items GROUP BY itemid)
SELECT
  p.*, shared_orders / a.n AS confidence,
  confidence / (b.n / (SELECT count(DISTINCT transactionid) FROM order_items)) AS lift
FROM item_pairs p
JOIN item_orders a ON a.itemid = p.itemid
JOIN item_orders b ON b.itemid = p.other_item
