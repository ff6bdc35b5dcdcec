WITH $lake
SELECT
  itemid,
  coalesce(
    list({'property': property, 'value': value} ORDER BY property) FILTER (WHERE value IS NOT NULL),
    []
  ) AS attributes,
  CAST(count(value) AS INT) AS attribute_count,
  max(date) AS last_recorded
FROM current_props
GROUP BY itemid
