WITH RECURSIVE $lake,
walk AS (
  SELECT itemid, categoryid, [categoryid] AS category_path
  FROM item_categories WHERE categoryid IS NOT NULL
  UNION ALL
  SELECT itemid, w.categoryid, list_prepend(parentid, category_path)
  FROM walk w JOIN first_parents p ON p.categoryid = category_path[1]
  WHERE parentid IS NOT NULL AND NOT list_contains(category_path, parentid)
)
SELECT
  itemid, categoryid, category_path[1] AS top_category,
  CAST(len(category_path) AS INT) AS depth, category_path
FROM walk
QUALIFY len(category_path) = max(len(category_path)) OVER (PARTITION BY itemid)
