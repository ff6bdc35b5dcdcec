WITH $lake
SELECT itemid, property, value, date AS max_date FROM latest_props
