WITH $lake,
changes AS (
  SELECT * FROM daily_props
  WINDOW w AS (PARTITION BY itemid, property ORDER BY date)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT
  itemid, property, date AS valid_from, lead(date) OVER w AS valid_to, value,
  CAST(row_number() OVER w AS INT) AS version
FROM changes
WINDOW w AS (PARTITION BY itemid, property ORDER BY date)
