WITH $lake
SELECT * FROM item_counts
