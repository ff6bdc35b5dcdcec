WITH shoppers AS (
  SELECT itemid, visitorid, count(*) OVER (PARTITION BY itemid) AS audience
  FROM raw_events
  WHERE event IN ('addtocart', 'transaction') AND itemid IS NOT NULL AND visitorid IS NOT NULL
  GROUP BY itemid, visitorid
),
pairs AS (
  SELECT a.itemid, b.itemid AS other_item, count(*) AS shared_shoppers,
    count(*) / (a.audience + b.audience - count(*)) AS similarity
  FROM shoppers a JOIN shoppers b ON a.visitorid = b.visitorid AND a.itemid <> b.itemid
  GROUP BY a.itemid, b.itemid, a.audience, b.audience
  HAVING count(*) >= 2
)
SELECT
  itemid,
  CAST(row_number() OVER (PARTITION BY itemid ORDER BY similarity DESC, other_item) AS INT)
    AS item_rank,
  other_item, shared_shoppers, similarity
FROM pairs
QUALIFY item_rank <= 10
