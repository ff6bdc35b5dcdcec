WITH $lake
SELECT * FROM item_counts ORDER BY itemid
