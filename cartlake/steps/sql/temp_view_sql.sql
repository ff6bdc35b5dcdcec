WITH $lake
SELECT DISTINCT
  property,
  count(*) OVER (PARTITION BY property) AS item_count,
  max(count(DISTINCT date)) OVER (PARTITION BY property) AS most_recorded_days
FROM lake_props
WHERE itemid IS NOT NULL
GROUP BY property, itemid
