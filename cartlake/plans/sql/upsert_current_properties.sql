WITH $lake,
first_table AS (
  SELECT * FROM dated_props
  WHERE delivered < DATE '2024-04-01'
  QUALIFY row_number() OVER (
    PARTITION BY itemid, property ORDER BY date DESC, value DESC NULLS LAST
  ) = 1
)
SELECT
  itemid, property, c.value, c.date,
  CASE
    WHEN f.date IS NULL THEN 'inserted'
    WHEN f.date <> c.date OR f.value IS DISTINCT FROM c.value THEN 'updated'
    ELSE 'kept'
  END AS action
FROM current_props c LEFT JOIN first_table f USING (itemid, property)
