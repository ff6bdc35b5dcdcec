-- Each item's price on each date it was recorded.
prices AS (
  SELECT itemid, date,
    CASE WHEN regexp_full_match(value, '[0-9]{1,9}(\.[0-9]{1,2})?')
      THEN TRY_CAST(value AS DECIMAL(11, 2)) END AS price
  FROM daily_props
  WHERE property = 'price'
)
