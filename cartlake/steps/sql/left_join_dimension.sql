WITH $lake
SELECT itemid, categoryid, parentid FROM item_categories LEFT JOIN raw_cats USING (categoryid)
