WITH $lake
SELECT millis AS "timestamp", date FROM lake_props
