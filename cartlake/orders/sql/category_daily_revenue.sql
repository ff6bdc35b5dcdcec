WITH $lake, $valued_orders,
categories AS (
  SELECT itemid, date, number AS categoryid FROM daily_props WHERE property = 'categoryid'
)
SELECT
  l.date AS day, categoryid, count(DISTINCT transactionid) AS order_count, count(*) AS line_count,
  count(price) AS priced_lines, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue
FROM order_lines l ASOF LEFT JOIN categories c ON c.itemid = l.itemid AND l.date >= c.date
WHERE l.date IS NOT NULL
GROUP BY l.date, categoryid
