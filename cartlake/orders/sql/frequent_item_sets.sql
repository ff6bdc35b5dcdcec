WITH RECURSIVE $order_items,
item_orders AS (SELECT itemid, list(transactionid) AS holders FROM order_items GROUP BY itemid),
bundles AS (
  SELECT [itemid] AS item_set, holders FROM item_orders
  UNION ALL
  SELECT list_append(item_set, i.itemid), list_intersect(b.holders, i.holders)
  FROM bundles b
  JOIN item_pairs p ON p.itemid = item_set[-1] AND p.other_item > p.itemid
  JOIN item_orders i ON i.itemid = p.other_item
  WHERE len(list_intersect(b.holders, i.holders)) >= 3
)
SELECT
  item_set, CAST(len(item_set) AS INT) AS set_size, len(holders) AS order_count,
  len(holders) / (SELECT count(DISTINCT transactionid) FROM order_items) AS support
FROM bundles
WHERE len(item_set) > 1
