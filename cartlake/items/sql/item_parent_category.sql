WITH $lake
SELECT itemid, number AS categoryid, parentid
FROM latest_props LEFT JOIN raw_cats c ON c.categoryid = number
WHERE property = 'categoryid'
