WITH $lake
SELECT * FROM (SELECT DISTINCT itemid FROM raw_props) LEFT JOIN item_counts USING (itemid)
