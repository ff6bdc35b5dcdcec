WITH $lake
SELECT itemid, TRY_CAST(number AS INT) AS available, categoryid
FROM latest_props JOIN item_categories USING (itemid)
WHERE property = 'available'
