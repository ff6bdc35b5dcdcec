WITH $lake, $items,
audit AS (
  SELECT
    itemid,
    (SELECT count(*) FROM latest_props p WHERE p.itemid = i.itemid AND property = 'categoryid')
      AS category_rows,
    (SELECT count(*) FROM latest_props p WHERE p.itemid = i.itemid AND property = 'available')
      AS availability_rows,
    (SELECT count(*) FROM items f WHERE f.itemid = i.itemid) AS fact_rows
  FROM (SELECT itemid FROM raw_props UNION SELECT itemid FROM raw_events) i
  WHERE itemid IS NOT NULL
)
SELECT
  *,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM raw_props p WHERE p.itemid = audit.itemid) THEN 'no_properties'
    WHEN category_rows = 0 THEN 'no_category'
    WHEN availability_rows = 0 THEN 'no_availability'
    WHEN fact_rows > 1 THEN 'multiplied'
    ELSE 'ok'
  END AS status
FROM audit
