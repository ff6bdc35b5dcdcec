WITH $lake, $csv_lines,
delivered_parents AS (
  SELECT numbers[1] AS categoryid, min(numbers[2]) AS parentid
  FROM data_lines
  WHERE dataset = 'cats' AND numbers[1] IS NOT NULL
  GROUP BY ALL
)
SELECT
  coalesce(o.categoryid, n.categoryid) AS categoryid,
  CASE WHEN o.categoryid IS NULL THEN 'added' WHEN n.categoryid IS NULL THEN 'removed' ELSE 'moved'
    END AS change,
  o.parentid AS old_parent,
  n.parentid AS new_parent,
  (SELECT count(*) FROM item_categories i WHERE i.categoryid = coalesce(o.categoryid, n.categoryid))
    AS item_count
FROM first_parents o FULL JOIN delivered_parents n ON n.categoryid = o.categoryid
WHERE o.categoryid IS NULL OR n.categoryid IS NULL OR o.parentid IS DISTINCT FROM n.parentid
