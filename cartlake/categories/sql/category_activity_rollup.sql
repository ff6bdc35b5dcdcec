WITH $lake
SELECT
  ['category', 'parent', NULL, 'total'][grouping(parentid, categoryid) + 1] AS rollup_level,
  parentid, categoryid, count(*) AS item_count,
  CAST(coalesce(sum(c.views), 0) AS BIGINT) AS views,
  CAST(coalesce(sum(c.added_to_cart), 0) AS BIGINT) AS added_to_cart,
  CAST(coalesce(sum(c.purchased), 0) AS BIGINT) AS purchased,
  sum(c.purchased) / nullif(sum(c.views), 0) AS conversion
FROM item_categories
LEFT JOIN first_parents USING (categoryid)
LEFT JOIN item_counts c USING (itemid)
GROUP BY ROLLUP (parentid, categoryid)
