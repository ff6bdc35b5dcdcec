SELECT
  itemid,
  count(*) FILTER (DATE '2024-05-06' - delivered < 90) AS kept_rows,
  count(*) FILTER (DATE '2024-05-06' - delivered >= 90) AS expired_rows,
  count(*) FILTER (event = 'view') AS views,
  count(*) FILTER (event = 'addtocart') AS added_to_cart,
  count(*) FILTER (event = 'transaction') AS purchased
FROM raw_events
GROUP BY itemid
