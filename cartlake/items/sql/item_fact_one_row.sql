WITH $lake
SELECT
  itemid, categoryid, parentid,
  CAST(coalesce(views, 0) AS INT) AS views,
  CAST(coalesce(added_to_cart, 0) AS INT) AS added_to_cart,
  CAST(coalesce(purchased, 0) AS INT) AS purchased,
  TRY_CAST(number AS INT) AS available
FROM item_categories
JOIN current_props USING (itemid)
LEFT JOIN first_parents USING (categoryid)
LEFT JOIN item_counts USING (itemid)
WHERE property = 'available'
