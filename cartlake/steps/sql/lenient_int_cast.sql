WITH $lake
SELECT itemid, property, value, number FROM lake_props WHERE property IN ('categoryid', 'available')
