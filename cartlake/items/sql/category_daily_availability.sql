WITH $lake,
item_days AS (
  SELECT itemid, CAST(unnest(
    (SELECT generate_series(min(delivered), max(delivered), INTERVAL 1 DAY) FROM raw_props)
  ) AS DATE) AS day
  FROM item_categories
)
SELECT
  day, c.number AS categoryid, count(*) AS item_count,
  count(*) FILTER (WHERE a.number = 1) AS in_stock,
  count(*) FILTER (WHERE a.number = 0) AS out_of_stock
FROM item_days d
ASOF JOIN (SELECT * FROM daily_props WHERE property = 'categoryid') c
  ON c.itemid = d.itemid AND d.day >= c.date
ASOF LEFT JOIN (SELECT * FROM daily_props WHERE property = 'available') a
  ON a.itemid = d.itemid AND d.day >= a.date
GROUP BY day, c.number
HAVING count(c.number) > 0
