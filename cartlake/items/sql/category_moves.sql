WITH $lake,
steps AS (
  SELECT *, lag(number) OVER (PARTITION BY itemid ORDER BY date) AS from_category
  FROM daily_props
  WHERE property = 'categoryid' AND number IS NOT NULL
)
SELECT
  from_category, number AS to_category,
  count(*) AS moves, count(DISTINCT itemid) AS item_count, max(date) AS last_move
FROM steps
WHERE from_category <> number
GROUP BY from_category, number
