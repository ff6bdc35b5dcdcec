WITH $lake,
ranked AS (
  SELECT itemid, purchased, row_number() OVER w AS item_rank,
    sum(purchased) OVER w AS so_far, sum(purchased) OVER () AS total
  FROM item_counts
  WHERE purchased > 0
  WINDOW w AS (ORDER BY purchased DESC, itemid)
)
SELECT
  itemid, purchased, item_rank, so_far / total AS cumulative_share,
  CASE
    WHEN (so_far - purchased) * 100 < total * 80 THEN 'A'
    WHEN (so_far - purchased) * 100 < total * 95 THEN 'B'
    ELSE 'C'
  END AS abc_class
FROM ranked
