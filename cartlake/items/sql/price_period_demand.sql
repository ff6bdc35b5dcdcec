WITH $lake, $prices,
changes AS (
  SELECT * FROM prices
  WINDOW by_date AS (PARTITION BY itemid ORDER BY date)
  QUALIFY row_number() OVER by_date = 1 OR price IS DISTINCT FROM lag(price) OVER by_date
),
periods AS (
  SELECT
    itemid, date AS valid_from, lead(date) OVER by_date AS valid_to,
    price, lag(price) OVER by_date AS previous_price
  FROM changes
  WINDOW by_date AS (PARTITION BY itemid ORDER BY date)
)
SELECT p.*, $event_counts
FROM periods p
LEFT JOIN lake_events e
  ON e.itemid = p.itemid AND e.date >= valid_from AND e.date < coalesce(valid_to, 'infinity')
GROUP BY ALL
