-- The item fact for each `edition` of the tables edition_events and edition_props.
facts AS (
  WITH newest AS (
    SELECT * FROM edition_props
    QUALIFY date = max(date) OVER (PARTITION BY edition, itemid, property)
  ),
  counts AS (
    SELECT edition, itemid, $event_counts FROM edition_events GROUP BY edition, itemid
  )
  SELECT
    c.edition, c.itemid, c.number AS categoryid, t.parentid,
    CAST(coalesce(views, 0) AS INT) AS views,
    CAST(coalesce(added_to_cart, 0) AS INT) AS added_to_cart,
    CAST(coalesce(purchased, 0) AS INT) AS purchased,
    TRY_CAST(a.number AS INT) AS available
  FROM newest c
  JOIN newest a ON a.edition = c.edition AND a.itemid = c.itemid AND a.property = 'available'
  LEFT JOIN raw_cats t ON t.categoryid = c.number
  LEFT JOIN counts e ON e.edition = c.edition AND e.itemid = c.itemid
  WHERE c.property = 'categoryid'
)
