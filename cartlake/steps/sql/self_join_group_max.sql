WITH $lake
SELECT itemid, property, value, date FROM latest_props WHERE property = 'categoryid'
