WITH $lake
SELECT itemid, property, value, date FROM lake_props WHERE property = 'categoryid'
