WITH RECURSIVE $order_items,
reach AS (
  SELECT DISTINCT itemid, itemid AS origin FROM item_pairs
  UNION
  SELECT other_item, origin FROM reach JOIN item_pairs USING (itemid) WHERE origin < other_item
)
SELECT itemid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY itemid
