WITH $lake,
days AS (
  SELECT
    itemid, property, date, count(*) AS row_count, count(DISTINCT [value]) AS value_count,
    first(value ORDER BY millis DESC, value DESC NULLS LAST) AS final_value,
    date = max(date) OVER (PARTITION BY itemid, property) AS is_current
  FROM dated_props
  GROUP BY itemid, property, date
)
SELECT * FROM days WHERE value_count > 1
