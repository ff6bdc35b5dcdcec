WITH $lake,
placed AS (SELECT * FROM current_props LEFT JOIN item_categories USING (itemid)),
sizes AS (SELECT categoryid, count(DISTINCT itemid) AS size FROM placed GROUP BY categoryid),
tallies AS (
  SELECT categoryid, property, value, count(*) AS n FROM placed WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
  t.categoryid, property,
  CAST(sum(n) AS BIGINT) AS item_count,
  sum(n) / size AS coverage,
  count(*) AS value_count,
  first(value ORDER BY n DESC, value) AS top_value
FROM tallies t JOIN sizes s ON s.categoryid IS NOT DISTINCT FROM t.categoryid
GROUP BY t.categoryid, property, size
