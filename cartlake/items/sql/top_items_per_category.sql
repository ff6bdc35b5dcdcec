WITH $lake
SELECT
  categoryid,
  row_number() OVER (PARTITION BY categoryid ORDER BY purchased DESC, views DESC, itemid)::INT
    AS item_rank,
  itemid, purchased, views
FROM item_categories JOIN item_counts USING (itemid)
WHERE categoryid IS NOT NULL AND purchased > 0
QUALIFY item_rank <= 5
